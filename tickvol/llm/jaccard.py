"""An exact Jaccard self-join on word shingles, with prefix filtering under multiple orderings.

Two similar sets share a prefix shingle under any global ordering of the shingles. Candidate pairs
are generated under one ordering and must also overlap under all the others (Rong et al., 2013)
before their texts are fetched and compared. Documents with identical sets collapse into one node.

A shingle set holds a text's distinct n-grams of ``words`` words, with A-Z lowercased. A shorter
text is a single shingle. A null or blank text has no shingles and matches nothing. Rows with the
same id and text are one document, different texts with the same id are separate documents, and
null ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
    zip_with,
)

from tickvol.frames import with_pushdown_barrier, spread
from tickvol.llm.components import find_component_roots
from tickvol.llm.documents import (
    IDENTITY_COLUMNS,
    key_to_doc_id,
    identity_columns,
    pack_rows,
    unpack_rows,
    utf8,
)
from tickvol.llm.shingles import compute_global_orderings, profile, shingle_set
from tickvol.llm.staging import Stage, scratch, materialize

_SLICE_MEMBERS = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """The shingle length (``words``) and minimum Jaccard similarity (``threshold``) for a match.

    The threshold is applied as an exact decimal. ``orders``, the number of global orderings, only
    affects how many candidate pairs reach verification.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words and orders must be positive, and threshold in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return (
            overlap * self.fraction.denominator
            >= (size_sum - overlap) * self.fraction.numerator
        )


class SimilarPairs(NamedTuple):
    """The ``links`` between classes of identical shingle sets, and each class's ``members``."""

    links: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> SimilarPairs:
    """Return all matches as ``class_a, class_b, jaccard``, and ``doc_id, class_id`` for each row.

    A class is identified by its smallest id. Near-duplicates of a text all match each other, so the
    output can be quadratic; :func:`similarity_components` finds clusters without listing all pairs.
    """
    with _build_prefix_index(docs, similarity) as index:
        members = index.buckets.withColumn("component", col("node"))
        links = index.verified(index.pairs_across(members, members))
        links = _join_node_column(links, index.classes, "first")
        endpoints = {"low": least("of_a", "of_b"), "high": greatest("of_a", "of_b")}
        links = links.withColumns(endpoints).select(
            key_to_doc_id("low.doc_key").alias("class_a"),
            key_to_doc_id("high.doc_key").alias("class_b"),
            "jaccard",
        )
        class_members = index.rows_with_first(index.classes).select(
            key_to_doc_id("doc_key").alias("doc_id"),
            key_to_doc_id("first.doc_key").alias("class_id"),
        )
        return SimilarPairs(
            materialize(links, "similar-pairs"),
            materialize(class_members, "equal-sets"),
        )


def similarity_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling components by smallest id."""
    return _assign_components(docs, similarity).select(
        key_to_doc_id("doc_key").alias("doc_id"),
        col("size").alias("n_shingles"),
        key_to_doc_id("first.doc_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate to one row per near-duplicate cluster, keeping the smallest id."""
    representatives = _assign_components(docs, similarity).where(
        struct(*IDENTITY_COLUMNS) == col("first")
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    unique_docs = (
        pack_rows(docs, *identity_columns())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(min_hash_row)
    )
    return unpack_rows(unique_docs.join(representatives, IDENTITY_COLUMNS, "semi"))


def _assign_components(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's identity key and set size, and its component's smallest key as ``first``.

    Bucket members are first compared only with the bucket's leader, which connects a large cluster
    of near-duplicates in linear time. Remaining pairs are checked only if not already connected.
    """
    with _build_prefix_index(docs, similarity) as index:
        stage = index.stage
        roots = find_component_roots(index.verified(index.pairs_with_leaders()), stage)

        non_leaders = index.buckets.where("node != leader.node")
        members = stage(
            _relabel(non_leaders.selectExpr("*", "node component"), "component", roots)
        )
        sizes = members.groupBy("shingle", "component").count()
        largest = sizes.groupBy("shingle").agg(
            F.max(struct("count", "component")).alias("top")
        )
        outside_largest = members.join(largest, "shingle").where(
            "component != top.component"
        )
        cross_links = index.verified(index.pairs_across(outside_largest, members))
        merged_roots = find_component_roots(
            stage(_relabel(_relabel(cross_links, "a", roots), "b", roots)), stage
        )

        classes = _relabel(_relabel(index.classes, "node", roots), "node", merged_roots)
        representatives = classes.groupBy("node").agg(F.min("first").alias("first"))
        return materialize(
            index.rows_with_first(classes.drop("first").join(representatives, "node")),
            "groups",
        )


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component root."""
    joined = rows.join(roots.select(col("node").alias(column), "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")


@contextmanager
def _build_prefix_index(
    docs: DataFrame, similarity: SimilaritySettings
) -> Iterator[_PrefixIndex]:
    with scratch(docs.sparkSession, "jaccard") as stage:
        yield _PrefixIndex(docs, similarity, stage)


class _PrefixIndex:
    """An inverted index of ``classes`` of identical sets, in ``buckets`` by prefix shingle."""

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings, stage: Stage
    ) -> None:
        self.stage = stage
        self._similarity = similarity
        self._texts = docs.select(*identity_columns(), utf8("text").alias("text"))
        self._profiles = self._profile_rows()
        by_digest = self._profiles.where("size > 0").groupBy("digest")
        representative = F.min(struct(*IDENTITY_COLUMNS)).alias("first")
        self.classes = stage(by_digest.agg(F.min("node").alias("node"), representative))
        self.buckets = self._fill_buckets()

    def rows_with_first(self, classes: DataFrame) -> DataFrame:
        """Add each row's class representative as ``first``; rows with no shingles use their own key."""
        joined = self._profiles.join(
            classes.select("digest", "first"), "digest", "left"
        )
        representative = coalesce("first", struct(*IDENTITY_COLUMNS)).alias("first")
        return joined.select(*IDENTITY_COLUMNS, "size", representative)

    def pairs_with_leaders(self) -> DataFrame:
        """Generate candidate pairs between each bucket's leader and its other members."""
        member = struct("position", "node", "size")
        pairs = self.buckets.select(col("leader").alias("a"), member.alias("b"))
        return self._within_reach(pairs.where("a.node != b.node"))

    def pairs_across(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Pair ``probes`` with bucket ``members`` in other components, salting large buckets."""
        member = struct("position", "node", "size", "component")
        n_salts = ceil(col("members") / _SLICE_MEMBERS)
        all_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
        node_salt = pmod(xxhash64("node"), n_salts)
        left = probes.select("shingle", all_salts.alias("slice"), member.alias("a"))
        right = members.select("shingle", node_salt.alias("slice"), member.alias("b"))
        pairs = left.join(right, ["shingle", "slice"]).where(
            "a.component != b.component"
        )
        return self._within_reach(pairs)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a, b`` that pass all remaining prefix filters and meet the threshold."""
        prefixes = _join_node_column(pairs, self._profiles, "other_prefixes")
        all_overlap = forall(zip_with("of_a", "of_b", arrays_overlap), lambda x: x)
        candidates = self.stage(prefixes.where(all_overlap).select("a", "b"))

        nodes = candidates.select(explode(array("a", "b")).alias("node")).distinct()
        candidate_keys = self._profiles.select("node", *IDENTITY_COLUMNS).join(
            nodes, "node"
        )
        texts = self._texts.join(candidate_keys, IDENTITY_COLUMNS).dropDuplicates(
            ["node"]
        )
        shingles = shingle_set("text", self._similarity.words).alias("shingles")
        sets = _join_node_column(
            candidates, self.stage(texts.select("node", shingles)), "shingles"
        )

        with_overlap = with_pushdown_barrier(
            sets, "shared", size(array_intersect("of_a", "of_b"))
        )
        overlap = col("shared").cast("long")
        size_sum = size("of_a").cast("long") + size("of_b")
        links = with_overlap.where(self._similarity.is_reached(overlap, size_sum))
        return self.stage(
            links.select("a", "b", (overlap / (size_sum - overlap)).alias("jaccard"))
        )

    def _profile_rows(self) -> DataFrame:
        """Compute each row's shingle profile and a ``node`` id, which is stable once staged."""
        texts = spread(self._texts)
        shingle_length = self._similarity.words
        counts = compute_global_orderings(
            texts, shingle_length, self._similarity.orders
        )
        orderings = texts.sparkSession.sparkContext.broadcast(counts)
        profiled = texts.withColumn(
            "of", profile("text", shingle_length, self._similarity.fraction, orderings)
        )
        node = monotonically_increasing_id().alias("node")
        try:
            return self.stage(profiled.select(*IDENTITY_COLUMNS, "of.*", node))
        finally:
            orderings.destroy()

    def _fill_buckets(self) -> DataFrame:
        """Return one row per bucket and node, with the bucket's size (``members``) and ``leader``.

        The leader is the node with the fewest rarer shingles, typically the original among edited
        copies. Buckets with identical members are deduplicated to the earliest in the prefix, since
        it lets the most pairs through the positional filter.
        """
        nodes = self._profiles.join(self.classes, "node", "semi")
        postings = nodes.select(
            "node", "size", posexplode("prefix").alias("position", "shingle")
        )
        shared_shingles = postings.groupBy("shingle").count().where("count > 1")
        shared_postings = self.stage(postings.join(shared_shingles, "shingle", "semi"))
        buckets = shared_postings.groupBy("shingle").agg(
            count("*").alias("members"),
            F.min("node").alias("lowest"),
            bit_xor(xxhash64("node")).alias("roster"),
            F.min(struct("position", "node", "size")).alias("leader"),
        )
        earliest = F.min(struct("leader", "shingle")).alias("bucket")
        unique_buckets = buckets.groupBy("members", "lowest", "roster").agg(earliest)
        return self.stage(
            shared_postings.join(
                unique_buckets.select("members", "bucket.*"), "shingle"
            )
        )

    def _within_reach(self, pairs: DataFrame) -> DataFrame:
        """Apply the positional filter: keep distinct pairs whose overlap bound meets the threshold."""
        max_overlap = expr("least(a.size - a.position, b.size - b.position)")
        candidates = pairs.where(
            self._similarity.is_reached(max_overlap, expr("a.size + b.size"))
        )
        endpoints = least("a.node", "b.node").alias("a"), greatest(
            "a.node", "b.node"
        ).alias("b")
        return candidates.select(*endpoints).distinct()


def _join_node_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``nodes`` onto both sides of each pair, as ``of_a`` and ``of_b``."""
    for side in "ab":
        values = nodes.select(col("node").alias(side), col(column).alias(f"of_{side}"))
        pairs = pairs.join(values, side)
    return pairs
