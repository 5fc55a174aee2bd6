"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity.

Spark counts every n-gram, without pruning, and stores the counts as sorted hash arrays in a shared
folder. Lookups need no shuffle: each worker memory-maps the arrays and searches them when scoring.

A text is tokenized into words, with A-Z lowercased, followed by an end token; a null or empty text
has only the end token. Duplicate rows are all counted. Out-of-vocabulary words share a single
unknown token, so a model trained on an empty table gives every token a probability of 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, when

from tickvol.errors import ModelError
from tickvol.frames import spread
from tickvol.llm.arrays import GOLDEN_RATIO_64, iter_chunks, ranges, hash_words
from tickvol.llm.documents import pack_rows, unpack_rows, utf8
from tickvol.llm.hash_arrays import HashArrays, write_hash_arrays, xxhash64
from tickvol.llm.staging import shuffle_cleanup_enabled, scratch, create_session_dir
from tickvol.sources import files

ORDER = 2
BASE_SMOOTHING = 0.1

_END_TOKEN_HASH = GOLDEN_RATIO_64
_START_TOKEN_ID = -2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_CHUNK_BYTES = 1 << 21
_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's lookup tables, training token count and three discounts per order.

    ``words`` holds each token's count, and the row index is the token's id. ``grams`` holds each
    n-gram's Kneser-Ney count. ``contexts`` holds the sum of those counts per context, and how many
    of them are 1, 2 and 3+.
    """

    words: HashArrays
    grams: HashArrays
    contexts: HashArrays
    n_tokens: int
    discounts: Sequence[Sequence[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)


def train_language_model(
    docs: DataFrame, order: int = ORDER, folder: str | None = None
) -> LanguageModel:
    """Train a model on ``text`` and save it to ``folder``, which all workers must be able to read.

    Without a folder, the model lasts for the lifetime of the application. It takes about 12 bytes
    per distinct n-gram of every order up to ``order``, and 24 bytes per context.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    folder = files.qualify_path(
        spark, folder or create_session_dir(spark, "language-model")
    )
    texts = spread(docs.select(utf8("text").alias("text")))
    with shuffle_cleanup_enabled(spark), scratch(spark, "n-grams") as stage:
        token_counts = stage(
            texts.mapInArrow(_emit_tokens, "key long").groupBy("key").count()
        )
        words = write_hash_arrays(token_counts, f"{folder}/words")
        id_columns = [f"id_{position}" for position in range(order)]
        schema = ", ".join(f"{name} long" for name in id_columns)
        ngrams = texts.mapInArrow(
            partial(_emit_ngrams, words=words, names=id_columns), schema
        )
        levels = [stage(ngrams.groupBy(id_columns).count())]
        while len(levels) < order:
            levels.insert(0, stage(_continuation_counts(levels[0])))
        contexts = stage(reduce(DataFrame.union, map(_context_counts, levels)))
        ngram_counts = [
            level.select(_ngram_key_column(level.columns[:-1]), "count")
            for level in levels
        ]
        model = LanguageModel(
            words=words,
            grams=write_hash_arrays(
                reduce(DataFrame.union, ngram_counts), f"{folder}/grams"
            ),
            contexts=write_hash_arrays(contexts, f"{folder}/contexts"),
            n_tokens=token_counts.agg(F.sum("count")).first()[0] or 0,
            discounts=[
                _estimate_discounts(_counts_of_counts(level)) for level in levels
            ],
        )
    files.write_json(spark, f"{folder}/model.json", asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved to ``folder`` by :func:`train_language_model`."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    if metadata is None:
        raise ModelError(f"there is no language model in {folder}")
    tables = {
        name: HashArrays(**metadata[name]) for name in ("words", "grams", "contexts")
    }
    return LanguageModel(**metadata | tables)


def with_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's log10 probability as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under a baseline unigram model with additive smoothing of ``BASE_SMOOTHING``.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(_score_texts(model, chunk))
            for chunk in iter_chunks(texts, _CHUNK_BYTES)
        ]
        return pa.concat_batches(batches).to_struct_array()

    score_udf = arrow_udf(score_batch, ", ".join(map(" ".join, _SCORE_TYPES.items())))
    scored = pack_rows(spread(docs), score_udf(utf8("text")).alias("of")).select(
        "row", "of.*"
    )
    scored = scored.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )
    return unpack_rows(scored, [*_SCORE_TYPES, "perplexity"])


def _continuation_counts(higher_order: DataFrame) -> DataFrame:
    """Count distinct tokens preceding each lower-order n-gram; use raw counts at a text's start."""
    id_columns = higher_order.columns[1:-1]
    weight = when(col(id_columns[0]) == _START_TOKEN_ID, col("count")).otherwise(1)
    return higher_order.groupBy(id_columns).agg(F.sum(weight).alias("count"))


def _context_counts(level: DataFrame) -> DataFrame:
    count = col("count")
    return level.groupBy(_ngram_key_column(level.columns[:-2])).agg(
        F.sum(count).alias("total"),
        count_if(count == 1).alias("once"),
        count_if(count == 2).alias("twice"),
        count_if(count > 2).alias("more"),
    )


def _counts_of_counts(level: DataFrame) -> dict[int, int]:
    return dict(
        level.where("count <= 4").groupBy(col("count").alias("times")).count().collect()
    )


def _estimate_discounts(count_freqs: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate one order's discounts from the number of n-grams with each count from 1 to 4."""
    if len(count_freqs) < 4:
        return _FALLBACK_DISCOUNTS
    base_discount = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    discounts = tuple(
        k - (k + 1) * base_discount * count_freqs[k + 1] / count_freqs[k]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _ngram_key_column(id_columns: Sequence[str]) -> Column:
    return (F.xxhash64(*id_columns) if id_columns else lit(0).cast("long")).alias("key")


def _ngram_key_array(ids: Sequence[np.ndarray]) -> np.ndarray:
    return xxhash64(ids) if ids else np.zeros(1, np.uint64)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes, including end tokens, and each text's offset into them."""
    hashes, offsets = hash_words(texts)
    return np.insert(hashes, offsets[1:], _END_TOKEN_HASH), offsets + np.arange(
        len(offsets)
    )


def _build_ngrams(ids: np.ndarray, offsets: np.ndarray, order: int) -> list[np.ndarray]:
    """Build the n-gram ending at each token, one array per position, padded with start tokens."""
    positions = ranges(0, np.diff(offsets))
    return [
        np.where(positions >= lag, np.roll(ids, lag), _START_TOKEN_ID)
        for lag in reversed(range(order))
    ]


def _emit_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            yield pa.record_batch({"key": _hash_tokens(texts)[0].view(np.int64)})


def _emit_ngrams(
    batches: Iterable[pa.RecordBatch], words: HashArrays, names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            hashes, offsets = _hash_tokens(texts)
            columns = _build_ngrams(words.lookup(hashes)[0], offsets, len(names))
            yield pa.record_batch(columns, names)


def _score_texts(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    hashes, offsets = _hash_tokens(texts)
    ids, (counts,) = model.words.lookup(hashes)
    vocab_size = len(model.words) + 1
    unigram_probability = (counts + BASE_SMOOTHING) / (
        model.n_tokens + BASE_SMOOTHING * vocab_size
    )

    history = _build_ngrams(ids, offsets, model.order)
    probability = np.full(len(ids), 1 / vocab_size)
    for order, discounts in enumerate(model.discounts, 1):
        ngram = history[-order:]
        _, (count,) = model.grams.lookup(_ngram_key_array(ngram))
        _, (total, *count_freqs) = model.contexts.lookup(_ngram_key_array(ngram[:-1]))
        discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            discount * freq for discount, freq in zip(discounts, count_freqs)
        )
        interpolated = (discounted_count + backoff_mass * probability) / np.maximum(
            total, 1
        )
        probability = np.where(total > 0, interpolated, probability)

    per_token = [
        np.ones_like(ids),
        np.sign(counts),
        np.log10(unigram_probability),
        np.log10(probability),
    ]
    return {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in zip(_SCORE_TYPES, per_token)
    }
