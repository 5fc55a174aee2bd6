import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows
from tickvol.llm import queries, repeats, suffix_array
from tickvol.llm.arrays import flatten_bytes
from tickvol.llm.suffix_array import (
    split_into_fragments,
    find_repeats,
    extract_substrings,
)

TEXTS = st.lists(st.text("ab\x00", max_size=60).map(str.encode), min_size=1, max_size=6)


def expected_removed_spans(
    texts: list[bytes], window: int
) -> list[list[tuple[int, int]]]:
    seen, spans = set(), []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(text[start : start + window])
        runs = (
            list(run)
            for is_repeat, run in groupby(range(len(text)), mask.__getitem__)
            if is_repeat
        )
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def extract_fragments(texts: list[bytes], window: int):
    fragment_index = split_into_fragments(pa.array(texts), window)
    data, offsets = flatten_bytes(pa.array(texts))
    return fragment_index, extract_substrings(
        data, offsets[fragment_index.text] + fragment_index.start, fragment_index.length
    )


def make_texts_with_repeats() -> list[str | None]:
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    excerpts = [passage[n % 40 : 300 - n % 7] for n in range(80)]
    return [
        *(
            f"{random_text(rng, n % 9)} {excerpt} {random_text(rng, 5)}"
            for n, excerpt in enumerate(excerpts)
        ),
        *(
            passage,
            passage,
            "q" * 99,
            "q" * 99,
            "z" * 100,
            "z" * 100,
            "y" * 101,
            "abc" * 900,
        ),
        *(
            long_text,
            long_text[70_000:140_000] + long_text[:150],
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]


@given(TEXTS, st.integers(2, 24), st.sampled_from([3, 1 << 16]))
def test_each_window_is_in_one_fragment_and_equal_windows_share_anchor(
    texts, window, batch_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_WINDOWS_AT_ONCE", batch_size)
        fragment_index = split_into_fragments(pa.array(texts), window)
    positions = []
    anchors_by_window = defaultdict(set)
    for text_idx, fragment_start, length, anchor in zip(*fragment_index):
        for start in range(fragment_start, fragment_start + length - window + 1):
            positions.append((text_idx, start))
            anchors_by_window[texts[text_idx][start : start + window]].add(anchor)
    assert positions == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - window + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@settings(deadline=None)
@given(TEXTS, st.integers(2, 16))
def test_finds_only_maximal_repeats_with_all_occurrences(texts, window):
    fragment_index, fragments = extract_fragments(
        [b"ab" * 9, *texts, texts[0][3:]], window
    )
    fragment_bytes = fragments.to_pylist()
    positions_by_substring = defaultdict(list)
    for fragment_id, fragment in enumerate(fragment_bytes):
        for start in range(len(fragment)):
            for end in range(start + window, len(fragment) + 1):
                positions_by_substring[fragment[start:end]].append((fragment_id, start))

    def differs_at_offset(positions: list[tuple[int, int]], offset: int) -> bool:
        shifted = ((n, start + offset) for n, start in positions)
        return (
            len(
                {
                    fragment_bytes[n][i] if 0 <= i < len(fragment_bytes[n]) else -n - 1
                    for n, i in shifted
                }
            )
            > 1
        )

    assert sorted(
        zip(*find_repeats(fragments, fragment_index.anchor, window))
    ) == sorted(
        (*position, len(substring), *positions[0])
        for substring, positions in positions_by_substring.items()
        if differs_at_offset(positions, -1)
        and differs_at_offset(positions, len(substring))
        for position in positions
    )


@pytest.mark.parametrize("bucket_limit", [repeats.BUCKET_LIMIT, 20, 1])
def test_spans_match_brute_force_regardless_of_bucket_limit(spark, bucket_limit):
    texts = make_texts_with_repeats()
    ids = [*range(-5, len(texts) - 6), None]
    spans = expected_removed_spans([(text or "").encode() for text in texts], 100)
    rows = list(zip(ids, texts, spans))
    rows += rows[:3] + rows[80:82]
    docs = documents(spark, [row[:2] for row in rows])
    actual = repeats.with_repeated_spans(docs, 100, bucket_limit).collect()
    assert sorted_rows(
        (*row[:2], list(map(tuple, row[2]))) for row in actual
    ) == sorted_rows(rows)


@pytest.mark.parametrize("bucket_limit", [repeats.BUCKET_LIMIT, 20])
def test_groups_list_every_occurrence_and_cover_every_repeat(spark, bucket_limit):
    texts = make_texts_with_repeats()[:86]
    groups = defaultdict(list)
    repeats_df = repeats.find_maximal_repeats(
        documents(spark, enumerate(texts)), 100, bucket_limit
    )
    for *group_key, doc_id, start in repeats_df.collect():
        groups[tuple(group_key)].append((doc_id, start))

    texts, duplicate_positions = [text.encode() for text in texts], set()
    for (first_doc_id, start, length), positions in groups.items():
        substring = texts[first_doc_id][start : start + length]
        matching_docs = ((n, text) for n, text in enumerate(texts) if substring in text)
        occurrences = [
            (n, i)
            for n, t in matching_docs
            for i in range(len(t))
            if t.startswith(substring, i)
        ]
        assert sorted(positions) == occurrences and occurrences[0] == (
            first_doc_id,
            start,
        )
        duplicate_positions |= {
            (n, i + offset) for n, i in occurrences[1:] for offset in range(length)
        }
    expected = enumerate(expected_removed_spans(texts, 100))
    assert duplicate_positions == {
        (n, i) for n, spans in expected for span in spans for i in range(*span)
    }


def test_remove_repeats_preserves_utf8_boundaries_nulls_and_extra_columns(spark):
    # In UTF-8, é and © share their last byte; ü and ö share their first byte.
    rows = [
        (1, "é-a shared passage-ü"),
        (2, "©-a shared passage-ö"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, "1 twice under one id 1"), (5, "2 twice under one id 2")]
    docs = corpus.with_conflicting_columns(documents(spark, rows), "repeated_spans")
    cleaned_df = repeats.remove_repeats(docs, 10)
    *texts, same_id_a, same_id_b = cleaned_df.orderBy("doc_id").select("text").collect()
    assert texts == [(rows[0][1],), ("©ö",), (None,), ("",)]
    assert sorted(map(len, [same_id_a.text, same_id_b.text])) == [2, 22]
    assert cleaned_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(cleaned_df)


def test_empty_input_has_no_repeats(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
    assert repeats.find_maximal_repeats(documents(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    docs = queries.load(spark, sample_dir, "documents").orderBy("doc_id").collect()
    texts = [doc.text.encode() for doc in docs]
    expected = []
    for doc, text, spans in zip(docs, texts, expected_removed_spans(texts, 100)):
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        cleaned = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = hashlib.sha256(cleaned).hexdigest()
        expected.append(
            (doc.doc_id, len(text), len(text) - len(cleaned), len(spans), digest)
        )
    assert sorted(queries.repeated_bytes(spark, sample_dir).collect()) == expected
