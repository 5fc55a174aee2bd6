"""Fault injection helpers for interrupting a job at a chosen point."""

from collections.abc import Callable

import pytest


class Interruption(Exception):
    """Raised to simulate a killed process."""


def fail_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    predicate: Callable[..., bool],
) -> None:
    """Patch ``target.name`` to raise in place of the first call whose args satisfy ``predicate``."""
    original = getattr(target, name)

    def wrapper(*args):
        if predicate(*args):
            monkeypatch.setattr(target, name, original)
            raise Interruption(name)
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)
