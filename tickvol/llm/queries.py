"""Predefined reports over a directory of corpus tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size

from tickvol.frames import spread
from tickvol.llm import bpe
from tickvol.llm.documents import is_held_out, utf8
from tickvol.llm.jaccard import SimilaritySettings, similarity_components
from tickvol.llm.language_model import train_language_model, with_perplexity
from tickvol.llm.mixing import MixSettings, cyclic_weights, plan_mix
from tickvol.llm.neighbours import nearest_neighbours
from tickvol.llm.repeats import bytes_outside_spans, with_repeated_spans
from tickvol.llm.toxicity import build_training_examples, train_toxicity
from tickvol.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tickvol.llm.vocabulary import read_vocabulary
from tickvol.sources.tables import table_path

SOURCE_MIX = MixSettings(cyclic_weights([1, 2, 3]))

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate byte count and a digest of its deduplicated text.

    A byte is a duplicate if it is part of a 100-byte substring that also occurs earlier.
    """
    with_spans = with_repeated_spans(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = length(utf8("text")).cast("long")
    return with_spans.withColumn(
        "kept", bytes_outside_spans("text", "repeated_spans")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is a multiple of 50."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``SOURCE_MIX`` samples from each document, with its source's target."""
    mix_plan = plan_mix(load(spark, data_dir, "documents"), SOURCE_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with a 20% holdout."""
    docs = load(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", 5)
    model = train_toxicity(
        build_training_examples(docs.where(~held_out), load(spark, data_dir, "labels"))
    )
    score = model.score("text").alias("score")
    scored = spread(docs).select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, using a model trained with a 10% holdout."""
    held_out = is_held_out("doc_id", 10).alias("held_out")
    docs = load(spark, data_dir, "documents").select("doc_id", held_out, "text")
    model = train_language_model(docs.where("NOT held_out"))
    count_columns = (
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
    )
    scored = with_perplexity(docs, model)
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 4-word shingles have Jaccard similarity >= 0.85."""
    docs = load(spark, data_dir, "documents")
    return similarity_components(docs, SimilaritySettings(words=4, threshold=0.85))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    vocabulary = read_vocabulary()
    encoded = bpe.encode(
        load(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(bpe.as_uint32("ids", vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
