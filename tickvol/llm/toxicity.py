"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Implements the model of Wang and Manning (2012). Each feature indicates whether a hashed n-gram
occurs in the text, so an insult has the same effect regardless of text length. The feature value is
the n-gram's log-count ratio between toxic and non-toxic texts, computed over all labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from tickvol.frames import with_pushdown_barrier, spread
from tickvol.llm.arrays import GOLDEN_RATIO_64, list_array, runs
from tickvol.llm.counters import count_cells
from tickvol.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    pack_rows,
    unpack_rows,
    utf8,
)
from tickvol.llm.staging import scratch

NGRAM_LENGTHS = range(3, 6)

_HASH_BUCKET_BITS = 22
_NUM_HASH_BUCKETS = 1 << _HASH_BUCKET_BITS
_BUCKETS_PER_CHUNK = 1 << 16
_CHARS_PER_CHUNK = 1 << 18
_EXAMPLES_PER_TASK = 3000
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted feature hash buckets (``cells``) with their log-count ``ratios`` and ``weights``."""

    cells: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts have no features."""
        coefficients = self.ratios * self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            lookup_features = _make_feature_lookup(self.cells)
            margins = np.array(
                [coefficients[lookup_features(text.as_py())].sum() for text in texts]
            )
            return pa.array(np.exp(-np.logaddexp(0, -(margins + self.intercept))))

        return arrow_udf(score_batch, "double")(utf8(text))


def build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text, toxic`` for documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Texts are deduplicated per label so that duplicates do not inflate their n-gram counts.
    """
    valid_labels = labels.select(col("doc_id").alias("doc_key"), "toxic").where(
        "toxic IN (0, 1)"
    )
    labelled_df = docs.select(*identity_columns()).join(valid_labels, "doc_key")
    deduped_df = labelled_df.groupBy("text_key", "toxic").agg(
        F.min("doc_key").alias("doc_key")
    )
    return (
        docs.select(*identity_columns(), "text")
        .join(deduped_df, IDENTITY_COLUMNS)
        .select("text", "toxic")
    )


def train_toxicity(
    examples: DataFrame,
    max_features: int = 50_000,
    min_g_statistic: float = 15,
    penalty: float = 10,
    examples_per_class: int = 10_000,
) -> ToxicityModel:
    """Fit the model to ``text, toxic`` rows, ignoring those whose label is not 0 or 1.

    Selects the top ``max_features`` n-grams by G statistic among those that reach
    ``min_g_statistic`` (15 corresponds to a p-value of about 0.0001). ``penalty`` is the L2
    strength: it scales half the squared weights relative to the summed log loss. If no features
    are selected, as with empty or single-class input, every text is scored with the smoothed
    fraction of toxic examples, or 0 if there are none.

    To fit the weights, larger classes are downsampled to about ``examples_per_class`` rows. Rows
    are sampled by text hash and weighted to represent the whole class.
    """
    valid_df = examples.where("toxic IN (0, 1)")
    with scratch(examples.sparkSession, "toxicity") as stage:
        train_df = spread(
            stage(valid_df.select(utf8("text").alias("text"), col("toxic").cast("int")))
        )
        class_sizes = dict(train_df.groupBy("toxic").count().collect())
        class_sizes = np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)])
        counts = count_cells(
            train_df, _hash_buckets_by_label, 2 * _NUM_HASH_BUCKETS
        ).reshape(2, _NUM_HASH_BUCKETS)
        buckets = _select_features(counts, class_sizes, max_features, min_g_statistic)
        clean_rates, toxic_rates = (counts[:, buckets] + 1.0) / (
            class_sizes[:, None] + 2
        )
        ratios = np.log(toxic_rates / clean_rates)
        if not len(buckets):
            odds = (class_sizes[1] + 0.5) / (class_sizes[0] + 0.5)
            return ToxicityModel(
                buckets, ratios, ratios, math.log(odds) if class_sizes[1] else -math.inf
            )
        sample_df = _stratified_sample(
            train_df, np.minimum(examples_per_class / class_sizes, 1).tolist()
        )
        fitted_params = _fit(
            stage(_extract_features(sample_df, buckets)),
            ratios,
            penalty / class_sizes.sum(),
        )
    return ToxicityModel(buckets, ratios, *fitted_params)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents whose ``text`` scores below ``threshold``."""
    scored_df = with_pushdown_barrier(
        pack_rows(spread(docs)), "score", model.score("row.text")
    )
    return unpack_rows(scored_df.where(col("score") < threshold))


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets after lowercasing and replacing ASCII punctuation with spaces."""
    padded = (
        f" {text.translate(_PUNCTUATION_TO_SPACE).decode(errors='replace').lower()} "
    )
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + NGRAM_LENGTHS[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = code_points * GOLDEN_RATIO_64
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_RATIO_64
            if length in NGRAM_LENGTHS:
                yield (hashes >> np.uint64(64 - _HASH_BUCKET_BITS)).view(np.int64)


def _distinct(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays, dtype=np.int32))
    return values[runs(values)[0]]


def _hash_buckets_by_label(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
        buckets = [chunk.astype(np.int32) for chunk in _hash_ngrams(text.as_py())]
        yield _distinct(buckets) + toxic * _NUM_HASH_BUCKETS


def _make_feature_lookup(buckets: np.ndarray) -> Callable[[bytes], np.ndarray]:
    """Build a function that maps a text to the indices of its features in ``buckets``."""
    is_feature = np.zeros(_NUM_HASH_BUCKETS, bool)
    is_feature[buckets] = True

    def lookup_features(text: bytes) -> np.ndarray:
        matches = [chunk[is_feature.take(chunk)] for chunk in _hash_ngrams(text)]
        return np.searchsorted(buckets, _distinct(matches))

    return lookup_features


def _select_features(
    counts: np.ndarray,
    class_sizes: np.ndarray,
    max_features: int,
    min_g_statistic: float,
) -> np.ndarray:
    """Select the buckets with the highest G statistic for feature presence versus label."""

    def entropy(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total_term, *class_terms = (n * np.log(np.maximum(n, 1)) for n in (a + b, a, b))
        return total_term - sum(class_terms)

    buckets, scores = [], []
    for start in range(0, _NUM_HASH_BUCKETS, _BUCKETS_PER_CHUNK):
        candidates = start + np.flatnonzero(
            counts[:, start : start + _BUCKETS_PER_CHUNK].any(axis=0)
        )
        doc_counts = counts[:, candidates].astype(np.int64)
        g_statistic = 2 * (
            entropy(*class_sizes)
            - entropy(*doc_counts)
            - entropy(*(class_sizes[:, None] - doc_counts))
        )
        is_significant = (g_statistic >= min_g_statistic) & class_sizes.all()
        buckets.append(candidates[is_significant])
        scores.append(g_statistic[is_significant])
    top_indices = np.argsort(-np.concatenate(scores), kind="stable")[:max_features]
    return np.sort(np.concatenate(buckets)[top_indices])


def _stratified_sample(df: DataFrame, fractions: list[float]) -> DataFrame:
    """Sample the given fraction of each label's rows and add an inverse-probability ``weight``."""
    fraction = lit(fractions)[col("toxic")]
    hash_range = 1 << 40
    sample_df = df.where(
        pmod(xxhash64("text"), lit(hash_range)) < fraction * hash_range
    )
    return sample_df.withColumn("weight", 1 / fraction)


def _extract_features(df: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Replace ``text`` with a ``present`` column holding each example's feature indices."""

    def featurize(texts: pa.Array) -> pa.Array:
        lookup_features = _make_feature_lookup(buckets)
        return list_array([lookup_features(text.as_py()) for text in texts], np.int32)

    feature_indices = arrow_udf(featurize, "array<int>")("text").alias("present")
    return df.select(feature_indices, "toxic", "weight")


def _fit(df: DataFrame, ratios: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    def to_sparse_vectors(indices: pa.Array) -> pa.Array:
        """Build sparse vectors using Spark ML's ``VectorUDT`` storage schema."""
        values = pa.ListArray.from_arrays(
            indices.offsets, ratios[indices.values.to_numpy()]
        )
        vector_type = np.zeros(len(indices), np.int8)
        size = np.full(len(indices), len(ratios), np.int32)
        fields = {
            "type": vector_type,
            "size": size,
            "indices": indices,
            "values": values,
        }
        return pa.record_batch(fields).to_struct_array()

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.set_column(0, "features", to_sparse_vectors(batch["present"]))
            for batch in batches
        )

    schema = StructType([StructField("features", VectorUDT()), *df.schema[1:]])
    n_partitions = math.ceil(df.count() / _EXAMPLES_PER_TASK)
    features_df = df.coalesce(n_partitions).mapInArrow(vectorize_batches, schema)
    model = LogisticRegression(
        labelCol="toxic", weightCol="weight", regParam=penalty, standardization=False
    ).fit(features_df)
    return model.coefficients.toArray(), model.intercept
