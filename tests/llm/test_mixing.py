import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.comparison import physical_plan
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sorted_rows,
    split_words,
)
from tickvol.llm import mixing, queries
from tickvol.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)

DOCS_PER_SOURCE = {
    "hot": 600,
    "B": 150,
    "a": 40,
    "é": 12,
    "😀": 3,
    "\uffff": 1,
    None: 25,
}


def make_source_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = [
        (random_text(rng, rng.randint(1, 40)), source)
        for source, n in DOCS_PER_SOURCE.items()
        for _ in range(n)
    ]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "void"),
        (random_text(rng, 20_000), "hot"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)] + [(None, "no id", "B")]


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute per-source targets by water-filling: repeatedly cap and redistribute the excess."""
    targets = {source: 0.0 for source in sizes if weights[source] <= 0}
    while remaining := sizes.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        caps = {source: max_epochs * sizes[source] for source in remaining}
        capped = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def assert_on_target(plan_rows: list, weights: dict, settings: MixSettings) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert (
            row.size == len(split_words(row.text))
            and row.copies < settings.max_epochs + 1
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes, weights, settings.volume * sum(sizes.values()), settings.max_epochs
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        sampled_words = sum(row.size * row.copies for row in rows)
        copies = [row.copies for row in rows]
        assert (
            abs(sampled_words - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert max(copies) - min(copies) <= 1


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, make_source_rows(), ", source string")


@pytest.mark.parametrize(
    ("volume", "epochs", "bits"), [(1, 3, 16), (0.4, 1.5, 2), (9, 2, 16)]
)
def test_plan_meets_water_filling_targets(docs, monkeypatch, volume, epochs, bits):
    monkeypatch.setattr(mixing, "_STRATUM_BITS", bits)
    sources = [*sorted([*filter(None, DOCS_PER_SOURCE), "void"]), None]
    settings = MixSettings(cyclic_weights([1, 2, 3]), volume, epochs)
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    assert_on_target(plan_mix(docs, settings).collect(), weights, settings)


def test_excludes_sources_without_positive_weight_above_broadcast_threshold(
    docs, monkeypatch
):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 2)
    weights = {"hot": 1, "a": 50, None: 2, "B": -1}
    settings = MixSettings(named_weights(weights))
    assert_on_target(
        plan_mix(docs, settings).collect(), defaultdict(int, weights), settings
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    settings = queries.SOURCE_MIX
    reseeded = replace(queries.SOURCE_MIX, seed=1)
    copies = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs, settings).collect()}
    )
    assert (
        Counter(row.doc_id for row in mix_sources(docs.coalesce(1), settings).collect())
        == copies
    )
    assert (
        Counter(row.doc_id for row in mix_sources(docs, reseeded).collect()) != copies
    )


def test_preserves_duplicates_and_extra_columns_without_python_udfs(spark):
    docs = documents(spark, [(1, "a b", "s")] * 2, ", source string")
    docs = corpus.with_conflicting_columns(docs, "copies", "target", "draw")
    result = mix_sources(docs, MixSettings(cyclic_weights([1]), volume=2))
    assert sorted_rows(result.collect()) == sorted_rows(docs.collect() * 2)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_empty_mix(docs):
    assert mix_sources(docs.limit(0), queries.SOURCE_MIX).isEmpty()


def test_report_sampled_word_count_approximates_input_size(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).toPandas()
    assert report["taken"].sum() == pytest.approx(report["size"].sum(), rel=0.02)
    assert (report["taken"] <= 3 * report["size"]).all()
