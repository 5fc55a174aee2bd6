"""Allow or block pages using URL host and path rules."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from tickvol.llm.documents import pack_rows, unpack_rows, utf8
from tickvol.llm.wildcards import Automaton

ALLOW, BLOCK = "allow", "block"
# The automaton's bitmasks use 64 bytes per pattern byte and are copied to every executor.
MAX_RULE_BYTES = 1 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, on paths starting with ``path``.

    Both support wildcards: ``?`` matches one character and ``*`` any sequence, excluding slashes.
    In the path, ``**`` matches any sequence, including slashes.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if (
            not self.host
            or "/" in self.host
            or "**" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"{self.name!r} is not a host followed by a path")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def patterns(self) -> list[str]:
        """Wildcard patterns to match against canonical URLs of the form ``.<host><path>``."""
        host = f"*.{self.host.translate(_LOWER_CASE)}"
        return [f"{host}{self.path}**"] if self.path else [host, f"{host}/**"]


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matching ``rule``, and its ``verdict``.

    The host follows the first ``://`` and is lowercased (ASCII only); the path excludes the query
    and fragment. Both are empty if the URL is null or has no ``://``. The longest matching rule
    takes precedence, and block rules win ties. If no rule matches, the rule is null and the verdict
    is ``default``. Each row is evaluated independently, regardless of URL length or duplicates.
    """
    ranked_rules = sorted(
        set(rules), key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    pattern_rules = [rule for rule in ranked_rules for _ in rule.patterns]
    patterns = [pattern for rule in ranked_rules for pattern in rule.patterns]
    if len("".join(patterns).encode()) > MAX_RULE_BYTES:
        raise ValueError(
            f"the rules exceed {MAX_RULE_BYTES} bytes; join long lists of plain hosts"
        )
    automaton = Automaton(patterns)
    outcomes = [{"rule": rule.name, "verdict": rule.verdict} for rule in pattern_rules]
    outcome_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    outcomes = pa.array([{"rule": None, "verdict": default}, *outcomes], outcome_type)

    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(urls) + 1)

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    packed_df = pack_rows(pages, host.alias("host"), path.alias("path"))
    canonical_url = utf8(concat(lit("."), "host", "path"))
    packed_df = packed_df.withColumn(
        "of", arrow_udf(match_rules, "rule string, verdict string")(canonical_url)
    )
    return unpack_rows(
        packed_df.select("row", "host", "path", "of.*"),
        ["host", "path", "rule", "verdict"],
    )


def filter_allowed_pages(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Return the pages allowed by :func:`apply_url_rules`, with their columns unchanged."""
    verdicts_df = apply_url_rules(pack_rows(pages, col("url")), rules, default)
    return unpack_rows(verdicts_df.where(col("verdict") == ALLOW))
