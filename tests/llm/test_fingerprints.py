import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tickvol.frames import create_local_df
from tickvol.llm.fingerprints import (
    Sketch,
    diff_fingerprints,
    fingerprint,
    paragraph_digests,
)

DIGESTS = st.sets(st.integers(0, 2**64 - 1), max_size=30)


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        filter(None, (line.strip() for line in (text or "").encode().splitlines()))
    )


def compared(versions_df):
    fingerprints_df = versions_df.withColumns(
        {"a": fingerprint("old"), "b": fingerprint("new")}
    )
    digest_columns = {f"in_{name}": paragraph_digests(name) for name in ("old", "new")}
    return fingerprints_df.withColumns(
        {"change": diff_fingerprints("a", "b"), **digest_columns}
    )


@given(DIGESTS, DIGESTS, DIGESTS, st.sampled_from([2, 8, 64]))
def test_peel_returns_exact_difference_or_none(shared, old, new, width):
    old, new = old | shared, new | shared
    resized = Sketch.parse(str(Sketch.of(old, 64))).resized(width)
    actual = (resized - Sketch.of(new, width)).peel()
    assert actual in (None, dict.fromkeys(old - new, 1) | dict.fromkeys(new - old, -1))


def test_small_sketch_recovers_small_change_in_large_document():
    old = Sketch.of(range(5000), 8)
    new = Sketch.of(range(2, 5001), 8)
    assert old.peel() is None
    assert (old - new).peel() == {0: 1, 1: 1, 5000: -1}


def test_recovers_differences_of_any_size(spark):
    rng = random.Random(8)
    lines = [random_text(rng, 5) for _ in range(20_000)]
    texts = [
        "\n".join(rng.choices(lines[:25], k=rng.randint(0, 40))) for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(lines),
        "\r\n\r\n".join(lines[3:]),
        "same\n" * 999,
        "same",
    ]
    pairs = [*zip(texts, texts[1:]), *zip(texts, texts), (None, "")]
    for row in compared(
        create_local_df(spark, pairs, "old string, new string")
    ).collect():
        old = count_paragraphs(row.old)
        new = count_paragraphs(row.new)
        intersection = (old & new).total()
        union = (old | new).total()
        assert row.change.likeness == (intersection / union if union else 1)
        assert row.change.removed == sorted(set(row.in_old) - set(row.in_new))
        assert row.change.added == sorted(set(row.in_new) - set(row.in_old))
        assert (row.a == row.b) == (old == new)


def test_handles_null_fingerprints_empty_input_and_extra_columns(spark):
    versions_df = corpus.with_conflicting_columns(
        create_local_df(spark, [("a", None)], "old string, new string")
    )
    assert versions_df.select(diff_fingerprints(fingerprint("old"), "new")).first() == (
        None,
    )
    corpus.assert_conflicting_columns_preserved(compared(versions_df))
    assert compared(versions_df.limit(0)).collect() == []
