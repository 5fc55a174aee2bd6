"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the table directory. All but the
last preserve their input columns. Null text is treated as empty and stays null, rows with the
same id and text count as one document, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tickvol.llm import bpe
from tickvol.llm.documents import utf8
from tickvol.llm.jaccard import drop_near_duplicates
from tickvol.llm.mixing import mix_sources
from tickvol.llm.queries import SOURCE_MIX, load
from tickvol.llm.repeats import remove_repeats
from tickvol.llm.staging import materialize
from tickvol.llm.toxicity import drop_toxic, build_training_examples, train_toxicity
from tickvol.llm.vocabulary import read_vocabulary
from tickvol.session import session_setting

# By the last stage, executors hold buffers from all earlier stages. Smaller Arrow batches produce
# the same ids with less memory, at the cost of re-encoding frequent words more often.
ENCODING_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "6m"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    examples = build_training_examples(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, train_toxicity(examples))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 100 bytes or more, and recompute ``n_chars``."""
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; duplicates keep their id."""
    return mix_sources(docs, SOURCE_MIX)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id, source, ids, n_tokens`` and ``round_trip`` (ids decode to the text)."""
    vocabulary = read_vocabulary()
    digest = sha2(utf8("text"), 256).alias("digest")
    tokens_df = bpe.encode(docs.select("doc_id", "source", "text", digest), vocabulary)
    round_trip = sha2(bpe.decode("ids", vocabulary), 256) == col("digest")
    n_tokens = size("ids").cast("long").alias("n_tokens")
    result_df = tokens_df.select(
        "doc_id", "source", "ids", n_tokens, round_trip.alias("round_trip")
    )
    with session_setting(spark, *ENCODING_BATCH_CONF), bpe.truncate_plan_strings(spark):
        return materialize(result_df, "tokens")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a shared Parquet table after each."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, encoding_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return encoding_stage(spark, docs, sf_dir)
