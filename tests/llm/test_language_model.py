import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words, split_words
from tickvol.errors import ModelError
from tickvol.llm import hash_arrays, queries
from tickvol.llm.hash_arrays import write_hash_arrays, xxhash64
from tickvol.llm.language_model import (
    load_language_model,
    train_language_model,
    with_perplexity,
)

START, END = "start", "end"


class ReferenceLanguageModel:
    """Dictionary-based reference n-gram model with modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.unigrams = Counter(
            ngram[-1] for text in texts for ngram in self.grams(text)
        )
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.after = defaultdict(Counter)
        self.discounts = {}
        for length in range(order, 0, -1):
            n, lower_order_counts = Counter(ngram_counts.values()), Counter()
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            ngram_counts = lower_order_counts

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.after[ngram[:-1]]
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts[ngram[-1]]
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * backoff_prob
        ) / next_counts.total()

    def scores(self, text: str | None) -> tuple:
        counts = [self.unigrams[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return (
            len(counts),
            np.count_nonzero(counts),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def zipf_texts(seed: int, count: int) -> list[str]:
    vocab = words(random.Random(6), 1500)
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(vocab) + 1)]
    return [
        " ".join(rng.choices(vocab, weights, k=rng.randint(0, 40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, output, order):
    train_texts = [*zipf_texts(1, 300), *EDGE_CASE_TEXTS, "twice over", "twice over"]
    eval_texts = [
        *train_texts[:5],
        *zipf_texts(2, 15),
        *EDGE_CASE_TEXTS,
        "never seen",
        "TWICE over",
    ]
    train_language_model(
        documents(spark, [(None, text) for text in train_texts]), order, output
    )
    model = load_language_model(spark, output)
    reference = ReferenceLanguageModel(train_texts, order)
    result = with_perplexity(documents(spark, enumerate(eval_texts)), model)
    for text, row in zip(eval_texts, sorted(result.collect()), strict=True):
        assert row[2:] == pytest.approx(reference.scores(text), rel=1e-9)


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(zipf_texts(1, 300), 3)
    for context in [
        (START, START),
        model.grams(zipf_texts(1, 1)[0])[3][:2],
        (b"?", b"?"),
    ]:
        tokens = [*model.unigrams, b"unknown"]
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_long_training_text_scores_higher_than_its_reverse(spark):
    long_text = random_text(random.Random(7), 400_000)
    model = train_language_model(documents(spark, [(1, long_text)]))
    docs = corpus.with_conflicting_columns(
        documents(spark, [(1, long_text), (2, " ".join(long_text.split()[::-1]))])
    )
    scored_df = with_perplexity(docs, model)
    original_row, reversed_row = scored_df.orderBy("doc_id").drop("text").collect()
    assert original_row.n_known == reversed_row.n_tokens == model.n_tokens == 400_001
    assert original_row.score > reversed_row.score
    corpus.assert_conflicting_columns_preserved(scored_df, replaced=["score"])


def test_training_and_scoring_handle_empty_input(spark, output):
    with pytest.raises(ModelError):
        load_language_model(spark, output)
    model = train_language_model(documents(spark, []))
    assert with_perplexity(documents(spark, [(1, "a b")]), model).first()[2:] == (
        3,
        0,
        0,
        0,
        1,
    )
    assert with_perplexity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("store", ["mounted", "remote"])
def test_lookup_finds_spark_hash_keys_across_shards(spark, output, monkeypatch, store):
    df = spark.range(-300, 300).select(
        F.xxhash64("id", -col("id")).alias("key"), F.abs("id")
    )
    table = write_hash_arrays(df, f"file:{output}", shard_rows=50)
    if store == "remote":
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "task_file_system", lambda uri: (remote_fs, uri[6:])
        )
    ids = np.array([*range(-400, 400), 5, 5])
    positions, (values,) = table.lookup(xxhash64([ids, -ids]))
    is_stored = (ids >= -300) & (ids < 300)
    assert (values == abs(ids) * is_stored).all() and (
        (positions >= 0) == is_stored
    ).all()
    assert set(positions[is_stored]) == set(range(len(table)))


def test_model_beats_unigram_baseline_on_held_out_data(spark, sample_dir):
    report = queries.language_model_scores(spark, sample_dir).toPandas()
    folds = [zlib.crc32(str(doc_id).encode()) % 10 for doc_id in report["doc_id"]]
    assert report["held_out"].tolist() == [fold == 0 for fold in folds]
    totals = report.groupby("held_out").sum()
    assert set(report["train_tokens"]) == {totals["n_tokens"][False]}
    assert totals["score"][True] > totals["base_score"][True]
