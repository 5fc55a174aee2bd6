import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows
from tickvol.frames import create_local_df
from tickvol.llm import queries
from tickvol.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_allowed_pages,
    apply_url_rules,
)
from tickvol.llm.wildcards import Automaton

# Glob pattern parts mapped to their equivalent regular expressions.
GLOB_PART_REGEXES = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**?": ".*[^/]",
    r"\*": r"\*",
}
GLOB_SUFFIX_REGEXES = {"": "", "*": "[^/]*", "**": ".*"}
PATTERNS = st.tuples(
    st.lists(st.sampled_from([*GLOB_PART_REGEXES]), max_size=5),
    st.sampled_from([*GLOB_SUFFIX_REGEXES]),
)

# Synthetic URLs mapped to their expected host, path and applied rule.
URLS = {
    "https://Blog.EXAMPLE.org/en/17?x=/es/#top": (
        "blog.example.org",
        "/en/17",
        "example.org/en/1",
    ),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://example.org": ("example.org", "", None),
    "http://example.org?/es/": ("example.org", "", None),
    "http://example.com:80/de/": ("example.com:80", "/de/", None),
    "http://example.net/a.com/de/": ("example.net", "/a.com/de/", None),
    "x://É.com/de/\n://com/fr/": ("É.com", "/de/\n://com/fr/", "com/de/"),
    "://com/fr/" + "x" * 500_000: ("com", "/fr/" + "x" * 500_000, "com/fr/"),
    **dict.fromkeys([*EDGE_CASE_TEXTS, "example.org/es/"], ("", "", None)),
}


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


@settings(deadline=None)
@given(
    st.lists(PATTERNS, max_size=60), st.lists(st.text("aé/*", max_size=7), max_size=20)
)
def test_automaton_matches_equivalent_regexes(patterns, texts):
    automaton = Automaton(["".join(parts) + suffix for parts, suffix in patterns])
    regexes = [
        "".join(map(GLOB_PART_REGEXES.get, parts)) + GLOB_SUFFIX_REGEXES[suffix]
        for parts, suffix in patterns
    ]
    matches = (
        [n for n, regex in enumerate(regexes) if re.fullmatch(regex, t)] for t in texts
    )
    expected = [min(indices, default=-1) for indices in matches]
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_matches_patterns_spanning_multiple_bitset_words():
    prefixes = [f"{'long' * 20}-{i}" for i in range(400)]
    matches = Automaton([f"{prefix}/*" for prefix in prefixes]).first_match(
        pa.array([f"{prefix}{path}" for path in ("/x", "/x/") for prefix in prefixes])
    )
    assert matches.tolist() == [*range(400), *[-1] * 400]


def test_longest_matching_rule_takes_precedence(spark):
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES} | {None: BLOCK}
    rows = apply_url_rules(
        make_pages_df(spark, [*URLS] * 2), queries.URL_RULES, default=BLOCK
    ).collect()
    assert len(rows) == 2 * len(URLS)
    assert all(row[2:] == (*URLS[row.url], verdicts[row.rule]) for row in rows)


def test_wildcards_respect_url_component_boundaries_and_block_wins_ties(spark):
    rules = [
        Rule(BLOCK, "ad*.TEST"),
        Rule(BLOCK, "*", "/**.ex?"),
        Rule(BLOCK, "b.test", "/?"),
    ]
    rules += [Rule(ALLOW, "b.test", "/a"), Rule(ALLOW, "ads.test", "/*/about")]
    allowed = [
        "x://ads.test/en/about",
        "x://bad.test/",
        "x://ad/x.test",
        "x://ad.testing",
        None,
    ]
    blocked = [
        "x://www.ads.test",
        "x://ads.test/a/b/about",
        "x://c.test/a/b.exe",
        "x://b.test/a",
    ]
    result = filter_allowed_pages(
        corpus.with_conflicting_columns(
            make_pages_df(spark, allowed + blocked), "verdict"
        ),
        rules,
    )
    assert [(row.url, row.verdict) for row in result.collect()] == [
        (u, "verdict") for u in allowed
    ]
    corpus.assert_conflicting_columns_preserved(result)


def test_handles_empty_rules_and_empty_input(spark):
    assert apply_url_rules(make_pages_df(spark, ["x://a/"]), []).first()[-2:] == (
        None,
        ALLOW,
    )
    assert apply_url_rules(make_pages_df(spark, []), queries.URL_RULES).isEmpty()


@pytest.mark.parametrize(
    "parts", [("deny", "a"), (BLOCK, ""), (BLOCK, "a/b"), (BLOCK, "a", "b")]
)
def test_rejects_malformed_rules(parts):
    with pytest.raises(ValueError):
        Rule(*parts)


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_df = queries.load(spark, sample_dir, "pages").select("page_id", "url")
    sample_df.union(make_pages_df(spark, URLS)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert sorted_rows(
        queries.url_verdicts(spark, str(tmp_path)).collect()
    ) == sorted_rows(expected)
