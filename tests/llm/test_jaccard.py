import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sorted_rows,
    words,
    split_words,
)
from tickvol.llm import jaccard
from tickvol.llm.jaccard import SimilaritySettings


def shingles(text: str | None, length: int) -> frozenset:
    tokens = split_words(text)
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + length]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int, float]]:
    non_empty = [
        (doc_id, shingle_set) for doc_id, shingle_set in enumerate(sets) if shingle_set
    ]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(non_empty, 2)
    )
    scores = (
        (a, b, Fraction(overlap, total - overlap)) for a, b, overlap, total in overlaps
    )
    return [
        (a, b, float(score))
        for a, b, score in scores
        if score >= Fraction(str(threshold))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicate clusters, a transitive chain, shared boilerplate and threshold pairs."""
    rng, texts = random.Random(2), []
    for n_words, n_copies in [(150, 60), (60, 15), (20, 10), (20_000, 2)]:
        original = words(rng, n_words)
        for _ in range(n_copies):
            variant = original.copy()
            for position in rng.sample(range(n_words), rng.randint(0, 4)):
                variant[position] = random_text(rng, rng.randint(0, 2))
            texts.append(" ".join(variant))
    chain_words = words(rng, 300)
    footer = random_text(rng, 80)
    numbered = [f"w{n}" for n in range(24)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 72, 6)]
    texts += [f"{random_text(rng, 3 + n)} {footer}" for n in range(25)]
    texts += [" ".join(numbered[:n]) for n in (16, 19, 20, 23, 24)]
    texts += [
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(4, 0.85), SimilaritySettings(2, 0.5, orders=1)]
)
def test_components_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "_SLICE_MEMBERS", 7)
    texts = make_near_duplicate_texts()
    sets = [shingles(text, similarity.words) for text in texts]
    component_ids = list(range(len(sets)))
    for a, b, _ in brute_force_similar_pairs(sets, similarity.threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]
    actual = jaccard.similarity_components(
        documents(spark, enumerate(texts)), similarity
    )
    assert sorted(actual.collect()) == list(
        zip(range(len(sets)), map(len, sets), component_ids)
    )


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, 5) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    edges, members = jaccard.similar_pairs(documents(spark, enumerate(texts)))
    assert sorted(members.collect()) == list(enumerate(class_ids))
    expected_edges = [
        edge
        for edge in brute_force_similar_pairs(sets, 0.8)
        if set(edge[:2]) <= set(class_ids)
    ]
    assert sorted(edges.collect()) == expected_edges
    assert 0.8 in {score for *_, score in expected_edges}


def test_candidate_pairs_scale_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    original_verified = jaccard._PrefixIndex.verified
    pair_counts = []

    def count_and_verify(index, pairs):
        pair_counts.append(pairs.count())
        return original_verified(index, pairs)

    monkeypatch.setattr(jaccard._PrefixIndex, "verified", count_and_verify)
    base_text = random_text(random.Random(3), 200)
    docs = documents(spark, [(n, f"{base_text} copy{n}") for n in range(1500)])
    assert {
        row.component_id for row in jaccard.similarity_components(docs).collect()
    } == {0}
    assert sum(pair_counts) < 5 * 1500


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    expected = [
        (1, "a b c"),
        (1, "other text"),
        (None, "no id"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    duplicates = [(1, "a b c"), (2, "A b  c"), (None, "other TEXT")]
    docs = corpus.with_conflicting_columns(
        documents(spark, expected + duplicates), "first"
    )
    result = jaccard.drop_near_duplicates(docs)
    assert sorted_rows(result.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert result.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_components(spark):
    assert jaccard.similarity_components(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("settings", [{"words": 0}, {"threshold": 0}, {"orders": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SimilaritySettings(**settings)
