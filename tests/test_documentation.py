from pathlib import Path

from tickvol.commands import COMMANDS
from tickvol.config import DEFAULTS
from tickvol.plans import named_queries

ROOT = Path(__file__).parents[1]


def find_undocumented(names, doc_path: str) -> list[str]:
    text = (ROOT / doc_path).read_text(encoding="utf-8")
    return [name for name in names if f"`{name}`" not in text]


def test_every_query_is_documented():
    assert find_undocumented(named_queries(), "docs/queries.md") == []


def test_every_command_and_setting_is_documented():
    commands = [command.__name__.replace("_", "-") for command in COMMANDS]
    assert find_undocumented([*commands, *vars(DEFAULTS)], "README.md") == []
