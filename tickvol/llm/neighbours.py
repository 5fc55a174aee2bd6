"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Each vector is assigned to the cell defined by the centroids nearest to its two halves. A query
probes cells in order of distance, and their entries are reranked by exact cosine similarity. The
number of probes is calibrated so that a sample of queries reaches the target recall against a
brute-force search of all rows. Consecutive cells are packed into shards of bounded size, so a
skewed cell, such as one with a third of the rows, is split across many tasks.

Input columns are ``vec_id, embedding``. Rows are dropped if the id is null or the vector is null,
zero, non-finite or not of the most common dimension. Duplicate ids keep the lexicographically
smallest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tickvol.frames import create_local_df, spread
from tickvol.llm.arrays import mixed, lengths_to_offsets, ranges, runs
from tickvol.llm.multi_index import Quantiser
from tickvol.llm.staging import materialize
from tickvol.session import get_shuffle_partitions

MAX_EXACT_QUERIES = 4096

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_CELL = 16
_MAX_CENTROIDS = 1024
_SHARD_ROWS_RANGE = range(256, 1 << 16)
_QUERIES_PER_BLOCK = 4096
_ROWS_PER_BATCH = 512
# Matrix products only select candidates. This covers their rounding error, which varies with a
# row's position in the matrix.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding the ``k`` nearest neighbours at a target ``recall``.

    Centroids are fitted on up to ``training_rows`` vectors, and the number of probes is calibrated
    on up to ``trial_queries`` queries. Both samples are drawn by hashing the ids with ``seed``.
    """

    k: int = 5
    recall: float = 0.97
    training_rows: int = 20_000
    trial_queries: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.k, self.training_rows, self.trial_queries) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "k and the sample sizes must be positive, and recall in (0, 1]"
            )


@dataclass(frozen=True, eq=False)
class _IndexLayout:
    """Index metadata: the quantiser, and the entry count and shard range of each cell."""

    quantiser: Quantiser
    sizes: np.ndarray
    first_shard: np.ndarray
    n_shards: np.ndarray

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Iterate over the non-empty cells, nearest first."""
        return filter(self.sizes.item, self.quantiser.traverse(vector))


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate nearest ``vectors``.

    The row with the query's own id is excluded. Each query gets ``k`` neighbours if that many
    exist, ordered by descending double-precision cosine similarity and then by id. The result is
    empty if either input is empty.
    """
    spark = vectors.sparkSession
    dimension = _infer_dimension(vectors)
    entries, valid_queries = (
        materialize(_prepare_vectors(df, dimension), "vectors")
        for df in (vectors, queries)
    )
    n_entries = entries.count()
    n_blocks = math.ceil(valid_queries.count() / _QUERIES_PER_BLOCK)
    if not n_entries or not n_blocks:
        return _top_k_matches(create_local_df(spark, [], _MATCH_SCHEMA), search.k)

    layout = _build_index_layout(entries, n_entries, search)
    probe = partial(
        _probe_shards,
        layout,
        _walk_length(layout, valid_queries, entries, search),
        search.k + 1,
    )
    base_schema = "vec_id long, embedding array<double>, shard long"
    probes = spread(valid_queries).mapInArrow(probe, f"{base_schema}, cells array<int>")
    indexed = entries.mapInArrow(
        partial(_assign_shards, layout), f"{base_schema}, cell long"
    )
    probes = probes.withColumn("block", pmod(F.hash("vec_id"), lit(n_blocks)))
    indexed = indexed.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))

    def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank_shard(probes, entries, search.k)

    cogrouped = probes.groupBy("shard", "block").cogroup(
        indexed.groupBy("shard", "block")
    )
    return _top_k_matches(cogrouped.applyInArrow(rerank, _MATCH_SCHEMA), search.k)


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Find exact nearest neighbours by brute force, for up to ``MAX_EXACT_QUERIES`` queries."""
    dimension = _infer_dimension(vectors)
    valid_queries = (
        _prepare_vectors(queries, dimension).limit(MAX_EXACT_QUERIES + 1).toArrow()
    )
    if len(valid_queries) > MAX_EXACT_QUERIES:
        raise ValueError(f"brute force takes at most {MAX_EXACT_QUERIES} queries")
    return _brute_force_search(valid_queries, _prepare_vectors(vectors, dimension), k)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id"), ["query_id", "vec_id"], "semi"
    ).count()
    return hits / total if (total := exact.count()) else 1.0


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return rows.where(is_valid).select(
        col("vec_id").cast("long"), vector.alias("embedding")
    )


def _infer_dimension(vectors: DataFrame) -> int:
    return (
        _filter_valid_vectors(vectors).agg(mode(F.size("embedding"), True)).first()[0]
        or 0
    )


def _prepare_vectors(rows: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(rows).where(F.size("embedding") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(rows: DataFrame, size: int, seed: int) -> pa.Table:
    return rows.orderBy(xxhash64(lit(seed), "vec_id")).limit(size).toArrow()


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def _build_index_layout(
    entries: DataFrame, n_entries: int, search: SearchSettings
) -> _IndexLayout:
    n_centroids = min(math.isqrt(n_entries // _ROWS_PER_CELL) + 1, _MAX_CENTROIDS)
    sample = _sample(entries, search.training_rows, search.seed)
    quantiser = Quantiser.fit(_units(sample), n_centroids)

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"cell": quantiser.cells(_units(batch))})
            for batch in batches
        )

    counts = (
        entries.mapInArrow(assign_cells, "cell long").groupBy("cell").count().toArrow()
    )
    cell_sizes = np.zeros(quantiser.n_cells, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    rows_per_partition = n_entries // get_shuffle_partitions(entries.sparkSession)
    rows_per_shard = min(
        max(rows_per_partition, _SHARD_ROWS_RANGE.start), _SHARD_ROWS_RANGE.stop
    )
    first_shard = lengths_to_offsets(cell_sizes)[:-1] // rows_per_shard
    return _IndexLayout(
        quantiser, cell_sizes, first_shard, -(-cell_sizes // rows_per_shard)
    )


def _walk_length(
    layout: _IndexLayout, queries: DataFrame, entries: DataFrame, search: SearchSettings
) -> int:
    """Return the number of cells that sampled queries must probe to reach the target recall."""
    sample = _sample(queries, search.trial_queries, search.seed)
    ground_truth = entries.join(
        broadcast(_brute_force_search(sample, entries, search.k)), "vec_id"
    ).toArrow()
    if not len(ground_truth):
        return 1
    query_ids = ground_truth["query_id"].to_numpy()
    cells = layout.quantiser.cells(_units(ground_truth))
    probe_counts = []
    for query_id, vector in zip(sample["vec_id"].to_numpy(), _units(sample)):
        remaining_cells = cells[query_ids == query_id].tolist()
        for n_probes, cell in enumerate(layout.walk(vector), 1):
            while cell in remaining_cells:
                remaining_cells.remove(cell)
                probe_counts.append(n_probes)
            if not remaining_cells:
                break
    return int(np.quantile(probe_counts, search.recall, method="higher"))


def _brute_force_search(queries: pa.Table, entries: DataFrame, k: int) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(queries, k)
        for batch in batches:
            top_k.offer(
                np.arange(len(queries)), batch["vec_id"].to_numpy(), _units(batch)
            )
        yield from top_k.table().to_batches()

    return _top_k_matches(entries.mapInArrow(scan_partition, _MATCH_SCHEMA), k)


def _assign_shards(
    layout: _IndexLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each entry to its nearest cell and, by id hash, to one of that cell's shards."""
    for batch in batches:
        cells = layout.quantiser.cells(_units(batch))
        id_hashes = mixed(batch["vec_id"].to_numpy().view(np.uint64)).view(np.int64)
        shards = layout.first_shard[cells] + id_hashes % np.maximum(
            layout.n_shards[cells], 1
        )
        yield batch.append_column("shard", pa.array(shards)).append_column(
            "cell", pa.array(cells)
        )


def _probe_shards(
    layout: _IndexLayout,
    n_cells: int,
    n_entries: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, listing the cells to search in that shard.

    Probing stops once it has covered at least ``n_cells`` cells and ``n_entries`` entries.
    """
    for batch in batches:
        for row, vector in enumerate(_units(batch)):
            probed_cells, n_candidates = [], 0
            for cell in layout.walk(vector):
                probed_cells.append(cell)
                n_candidates += layout.sizes.item(cell)
                if len(probed_cells) >= n_cells and n_candidates >= n_entries:
                    break
            shards = ranges(
                layout.first_shard[probed_cells], layout.n_shards[probed_cells]
            )
            order = np.argsort(shards)
            cells = np.repeat(probed_cells, layout.n_shards[probed_cells])[
                order
            ].astype(np.int32)
            starts, lengths = runs(shards[order])
            probes = batch.take(np.full(len(starts), row))
            probes = probes.append_column("shard", pa.array(shards[order][starts]))
            cells_by_shard = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), cells
            )
            yield probes.append_column("cells", cells_by_shard)


def _rerank_shard(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches from the cells it probes in one shard."""
    top_k = _TopKAccumulator(probes, k)
    if len(probes) and len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        unit_vectors = _units(entries)
        cell_lists = probes["cells"].combine_chunks()
        order = np.argsort(
            probed_cells := cell_lists.flatten().to_numpy().astype(np.int64)
        )
        probed_cells = probed_cells[order]
        query_indices = cell_lists.value_parent_indices().to_numpy()[order]
        for start, size in zip(*runs(cells)):
            low, high = np.searchsorted(probed_cells, [cells[start], cells[start] + 1])
            cell_slice = slice(start, start + size)
            top_k.offer(
                query_indices[low:high], ids[cell_slice], unit_vectors[cell_slice]
            )
    return top_k.table()


class _TopKAccumulator:
    """Tracks the ``k`` highest-scoring entries seen so far for each query."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self._query_ids = queries["vec_id"].to_numpy()
        self._units = _units(queries)
        self._k = k
        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), np.int64)

    def offer(
        self, queries: np.ndarray, ids: np.ndarray, unit_vectors: np.ndarray
    ) -> None:
        """Score candidate entries and update the top ``k`` for the row indices in ``queries``."""
        for offset in range(0, len(ids), _ROWS_PER_BATCH):
            chunk = slice(offset, offset + _ROWS_PER_BATCH)
            for start in range(0, len(queries), _ROWS_PER_BATCH):
                self._merge(
                    queries[start : start + _ROWS_PER_BATCH],
                    ids[chunk],
                    unit_vectors[chunk],
                )

    def table(self) -> pa.Table:
        query_indices, ranks = np.nonzero(self._scores > -np.inf)
        matches = {
            "vec_id": self._ids[query_indices, ranks],
            "score": self._scores[query_indices, ranks],
        }
        return pa.table({"query_id": self._query_ids[query_indices], **matches})

    def _merge(
        self, queries: np.ndarray, ids: np.ndarray, unit_vectors: np.ndarray
    ) -> None:
        approx_scores = self._units[queries] @ unit_vectors.T
        approx_scores[self._query_ids[queries, None] == ids] = -np.inf
        is_candidate = approx_scores + _TOLERANCE > self._scores[queries, -1:]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            query_index = queries[row]
            mask = is_candidate[row]
            exact_scores = (unit_vectors[mask] * self._units[query_index]).sum(axis=1)
            scores = np.concatenate([self._scores[query_index], exact_scores])
            vec_ids = np.concatenate([self._ids[query_index], ids[mask]])
            top_k = np.lexsort((vec_ids, -scores))[: self._k]
            self._scores[query_index], self._ids[query_index] = (
                scores[top_k],
                vec_ids[top_k],
            )


def _units(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as a matrix with L2-normalised rows."""
    if not len(rows):
        return np.empty((0, 0))
    matrix = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))
