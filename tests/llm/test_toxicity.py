import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows
from tickvol.frames import create_local_df
from tickvol.llm import queries
from tickvol.llm.toxicity import drop_toxic, build_training_examples, train_toxicity

# Made-up insults.
INSULTS = ["grawlix", "zquorf", "plöxhead"]


def make_examples_df(spark, seed: int, count: int):
    rng, rows = random.Random(seed), []
    for i in range(count):
        insult = rng.choice(INSULTS) + rng.choice(["", "s", "!"]) if i % 5 == 0 else ""
        text = f"{random_text(rng, rng.randint(1, 200))} {insult} {random_text(rng, rng.randint(0, 20))}"
        rows.append((text, int(bool(insult))))
    return create_local_df(spark, rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        *((text, 0) for text in EDGE_CASE_TEXTS),
        ("grawlix", None),
        ("zquorf", 7),
    ]
    return train_toxicity(
        make_examples_df(spark, 1, 400).union(
            create_local_df(spark, edge_cases, "a string, b int")
        )
    )


def test_held_out_texts_are_classified_correctly(spark, model):
    scored_rows = (
        make_examples_df(spark, 2, 300).select("toxic", model.score("text")).collect()
    )
    assert all((score >= 0.5) == label for label, score in scored_rows)


def test_features_are_scaled_by_log_count_ratio(spark):
    rows = [("abc", 1)] * 30 + [("abc", 0)] * 2 + [("", 1)] * 10 + [("", 0)] * 58
    classifier = train_toxicity(
        create_local_df(spark, rows, "text string, toxic int"), penalty=1.0
    )
    assert classifier.ratios == pytest.approx([np.log(31 / 42 / (3 / 62))] * 6)
    margins = classifier.intercept + np.array(
        [classifier.ratios @ classifier.weights, 0]
    )
    residuals = [32, 68] / (1 + np.exp(-margins)) - [30, 10]
    gradient = [
        residuals.sum(),
        *(residuals[0] * classifier.ratios + classifier.weights),
    ]
    assert gradient == pytest.approx([0] * 7, abs=1e-2)


def test_downsampling_majority_class_preserves_calibration(spark):
    rows = [(f"{'abc' * (n % 2)} {'.' * n}", int(n % 20 == 1)) for n in range(20, 2020)]
    df = create_local_df(spark, rows, "text string, toxic int")
    classifier = train_toxicity(df, penalty=0.1, examples_per_class=500)
    assert df.agg(F.max(classifier.score("text"))).first()[0] == pytest.approx(
        0.1, abs=0.03
    )


def test_filter_scans_full_text_and_keeps_non_toxic_edge_cases(spark, model):
    long_text = "tidy words " * 100_000
    non_toxic_rows = [
        *enumerate([long_text, *EDGE_CASE_TEXTS]),
        (None, "an ko"),
        (1, None),
    ]
    docs = corpus.with_conflicting_columns(
        documents(
            spark, [*non_toxic_rows, (50, f"{long_text}, GRAWLIX."), (51, "zquorf")]
        )
    )
    result = drop_toxic(docs, model)
    assert sorted_rows(result.select("doc_id", "text").collect()) == sorted_rows(
        non_toxic_rows
    )
    corpus.assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([0, 0], 0), ([1], 0.75), ([0, 1], 0.5)]
)
def test_score_falls_back_to_prior_without_informative_features(
    spark, labels, expected
):
    train_df = create_local_df(
        spark, [("some text", label) for label in labels], "text string, toxic int"
    )
    (score,) = (
        documents(spark, [(1, "text")])
        .select(train_toxicity(train_df).score("text"))
        .first()
    )
    assert score == pytest.approx(expected)


def test_training_examples_are_deduplicated_by_text_and_label(spark):
    docs = documents(
        spark, [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "c"), (None, "d")]
    )
    labels = [(1, 1), (1, 1), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)]
    examples_df = build_training_examples(
        docs, create_local_df(spark, labels, "doc_id long, toxic int")
    )
    assert sorted(examples_df.collect()) == [("a", 0), ("a", 1)]


def test_report_does_not_leak_held_out_labels_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(300)]
    insults = [
        "zquorf" if is_held_out else "grawlix" * (n % 3 == 0)
        for n, is_held_out in enumerate(held_out)
    ]
    rows = [
        (n, f"text {n} {insult}", int(bool(insult))) for n, insult in enumerate(insults)
    ]
    df = documents(spark, rows, ", toxic int")
    df.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    report = queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.held_out for row in report] == held_out
    assert [row.predicted for row in report] == [
        insult == "grawlix" for insult in insults
    ]
