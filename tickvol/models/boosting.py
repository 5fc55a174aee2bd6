"""Second-order gradient boosting on histograms that Spark aggregates over all rows.

The method follows Chen and Guestrin (2016). On a cluster, cost is dominated by the number of
passes over the data. Growing one level of one tree per pass, as Spark ML does, takes 1,200 passes
for 200 trees of depth 6. This module pipelines trees in small batches ("waves"): each pass adds a
level to every growing tree, finalises the leaf values of the oldest wave and starts a new wave,
which takes 56 passes. Upper-level splits therefore use slightly stale gradients, but a tree's leaf
values and reported gains always account for all preceding trees.

Each task produces megabytes of partial aggregates per pass and ensemble. These are shuffled by
tree, and the reducer that merges them also computes that tree's splits or leaf values. Only the
trees are collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, percentile_approx

from tickvol.models.detectors import BoostedTrees, model_inputs
from tickvol.models.trees import Node
from tickvol.schemas import FEATURES

BINS = 128
LAST_BIN = BINS - 1
TREES_PER_WAVE = 4
# Refresh cached margins after this many passes; in between, tasks score new trees on the fly.
PASSES_PER_REFRESH = 6
ARROW_BATCHES_PER_BLOCK = 5
MIN_ROWS_PER_TASK = 20_000
# Task output size is independent of row count, so use more tasks than cores only above this limit.
MAX_ROWS_PER_TASK = 4_000_000
# Each reducer reads about as much data as this many map tasks write for one ensemble.
TASKS_PER_REDUCER = 6
NO_FOLD = -1

# Derivative sums used to split one growing tree or to finalise the leaves of one full-depth wave.
type _Sums = list[np.ndarray]
# A partial aggregate, keyed by (step index within the pass, partition index).
type _Subtotal = tuple[tuple[int, int], _Sums]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    n_estimators: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_child_weight: float = 3.0
    min_split_gain: float = 0.1
    l2: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class _Block:
    """A batch of training rows, with ``bins`` indexed by feature and ``margins`` by ensemble."""

    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    row_hash: np.ndarray
    margins: np.ndarray


class _Tree:
    """A decision tree grown level by level. Nodes without a split route all rows left."""

    def __init__(self, number: int, settings: BoostingSettings) -> None:
        rng = np.random.default_rng([settings.seed, number])
        n_features = max(round(settings.feature_share * len(FEATURES)), 1)
        self.features = np.sort(rng.choice(len(FEATURES), n_features, replace=False))
        self._multiplier = rng.integers(2**32, dtype=np.uint32) | 1
        self._row_limit = int(settings.row_share * (2**32 - 1))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.values = np.zeros(0)
        self.gains = np.zeros(len(FEATURES))

    def draws(self, row_hash: np.ndarray) -> np.ndarray:
        """Return the tree's row subsampling mask, which is deterministic across task retries."""
        return row_hash * self._multiplier <= self._row_limit

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index at the current deepest level."""
        n_rows = bins.shape[1]
        row = np.arange(n_rows)
        node = np.zeros(n_rows, dtype=np.intp)
        for feature, last_left_bin in self.levels:
            feature_bins = bins.take((feature * n_rows).take(node) + row)
            node += node + (feature_bins > last_left_bin.take(node))
        return node

    def histogram(
        self, bins: np.ndarray, mask: np.ndarray, derivatives: np.ndarray
    ) -> np.ndarray:
        """Sum the sampled rows' gradients and Hessians by feature, deepest-level node and bin.

        Gradients change between passes, so histogram subtraction from the parent is not possible.
        """
        rows = np.flatnonzero(mask)
        offset = self.route(bins).take(rows) * BINS
        size = BINS << len(self.levels)
        indices = [offset + bins[feature].take(rows) for feature in self.features]
        sums = [
            [np.bincount(i, d, size) for i in indices]
            for d in derivatives.take(rows, axis=1)
        ]
        return np.array(sums, float).reshape(2, len(indices), -1, BINS)

    def split(self, histogram: np.ndarray, settings: BoostingSettings) -> None:
        """Add a level by choosing each node's best split from the histogram."""
        left = histogram.cumsum(axis=-1)
        total = left[..., -1:]
        right = total - left
        left_score, right_score, score = (
            g**2 / (h + settings.l2) for g, h in (left, right, total)
        )
        is_allowed = np.minimum(left[1], right[1]) >= settings.min_child_weight
        gains = np.hstack(np.where(is_allowed, left_score + right_score - score, 0))
        position, last_left_bin = np.divmod(gains.argmax(axis=1), BINS)
        feature = self.features[position]
        gain = gains.max(axis=1)
        should_split = gain > settings.min_split_gain
        last_left_bin = np.where(should_split, last_left_bin, LAST_BIN).astype(np.uint8)
        self.levels.append((feature, last_left_bin))
        best = (..., position, np.arange(len(gain)), last_left_bin)
        self.set_leaves(
            np.stack([left[best], right[best]], axis=-1).reshape(2, -1), settings
        )

    def set_gains(self, sums: np.ndarray, settings: BoostingSettings) -> None:
        """Set the total split gain per feature from the leaves' gradient and Hessian sums."""
        totals = np.zeros(len(FEATURES))
        for feature, last_left_bin in reversed(self.levels):
            left, right = sums[:, 0::2], sums[:, 1::2]
            sums = left + right
            score_l, score_r, score = (
                g**2 / (h + settings.l2) for g, h in (left, right, sums)
            )
            gain = (score_l + score_r - score).clip(0) * (last_left_bin != LAST_BIN)
            totals += np.bincount(feature, gain, len(FEATURES))
        self.gains = totals

    def set_leaves(self, sums: np.ndarray, settings: BoostingSettings) -> None:
        """Set each leaf value to its regularised Newton step, scaled by the learning rate."""
        gradient, hessian = sums
        self.values = (
            -settings.learning_rate * gradient / (hessian.clip(0) + settings.l2)
        )

    def nodes(self, tree_no: int, cuts: Sequence[np.ndarray]) -> Iterator[Node]:
        """Export the tree's nodes, mapping bins to thresholds and skipping pass-through nodes."""

        def visit(depth: int, node: int, number: int) -> Iterator[Node]:
            if depth == len(self.levels):
                yield Node(tree_no, number, leaf=float(self.values[node]))
                return
            feature, last_left_bin = (int(array[node]) for array in self.levels[depth])
            if last_left_bin == LAST_BIN:
                yield from visit(depth + 1, 2 * node, number)
                return
            left, right = 2 * number + 1, 2 * number + 2
            yield Node(
                tree_no,
                number,
                feature,
                float(cuts[feature][last_left_bin]),
                left,
                right,
            )
            yield from visit(depth + 1, 2 * node, left)
            yield from visit(depth + 1, 2 * node + 1, right)

        return visit(0, 0, 0)


@dataclass(frozen=True)
class _PassRequest:
    """Specifies the aggregates to compute for one ensemble in a pass over the data."""

    held_out: int | None
    positive_weight: float
    settings: BoostingSettings
    new_trees: tuple[_Tree, ...]
    growing: tuple[_Tree, ...]
    full_grown: tuple[_Tree, ...]

    def margin(self, bins: np.ndarray, base_margin: np.ndarray) -> np.ndarray:
        return sum(
            (tree.values.take(tree.route(bins)) for tree in self.new_trees), base_margin
        )

    def answer(self, block: _Block, base_margin: np.ndarray) -> Iterator[_Sums]:
        """Yield one histogram per growing tree, then the leaf sums of the full-depth wave."""
        is_train = block.fold != self.held_out
        bins = block.bins.compress(is_train, axis=1)
        label = block.label[is_train]
        row_hash = block.row_hash[is_train]
        margin = self.margin(bins, base_margin[is_train])

        derivatives = self._derivatives(margin, label)[:2]
        for tree in self.growing:
            yield [tree.histogram(bins, tree.draws(row_hash), derivatives)]
        yield list(self._leaf_sums(bins, label, row_hash, margin))

    def steps(self) -> list[Callable[[_Sums], list[_Tree]]]:
        """Return a callback per output of :meth:`answer` to update trees from its global sums."""
        return [*(partial(self._deepen, tree) for tree in self.growing), self._finish]

    def _deepen(self, tree: _Tree, totals: _Sums) -> list[_Tree]:
        (histogram,) = totals
        tree.split(histogram, self.settings)
        return [tree]

    def _finish(self, totals: _Sums) -> list[_Tree]:
        # Each tree's sums were computed with provisional leaf values for earlier trees in the wave.
        # Finalising those values shifts the sums slightly, so correct for rows the leaves share.
        totals_iter, leaf_deltas = iter(totals), []
        for tree in self.full_grown:
            provisional, sums = tree.values, next(totals_iter)
            sums = sums + sum([next(totals_iter) @ delta for delta in leaf_deltas])
            tree.set_leaves(sums, self.settings)
            tree.set_gains(sums, self.settings)
            leaf_deltas.append(tree.values - provisional)
        return list(self.full_grown)

    def _leaf_sums(
        self,
        bins: np.ndarray,
        label: np.ndarray,
        row_hash: np.ndarray,
        margin: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each full-depth tree's sums by leaf, then by leaf pair with each earlier tree."""
        prev_leaves = []
        for tree in self.full_grown:
            derivs, leaf = self._derivatives(margin, label) * tree.draws(
                row_hash
            ), tree.route(bins)
            size = len(tree.values)
            yield np.array([np.bincount(leaf, d, size) for d in derivs[:2]])
            for prev_leaf in prev_leaves:
                pair_sums = [
                    np.bincount(leaf * size + prev_leaf, d, size**2) for d in derivs[1:]
                ]
                yield np.reshape(pair_sums, (2, size, size))
            prev_leaves.append(leaf)
            margin = margin + tree.values.take(leaf)

    def _derivatives(self, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return the first three derivatives of each row's weighted log-loss."""
        p = 1 / (1 + np.exp(-margin))
        weight = np.where(label, self.positive_weight, 1.0)
        return weight * [p - label, p * (1 - p), p * (1 - p) * (1 - 2 * p)]


class _Ensemble:
    """Training state for one model, tracking its unfinished and finished trees."""

    def __init__(
        self, held_out: int | None, positive_weight: float, settings: BoostingSettings
    ):
        self._settings = settings
        self._request = _PassRequest(held_out, positive_weight, settings, (), (), ())
        self._unfinished: list[_Tree] = []
        self.finished: list[_Tree] = []
        self.n_cached = 0

    def next_request(self) -> _PassRequest:
        """Initialise the next wave and build the pass request for all unfinished trees."""
        n_started = len(self.finished) + len(self._unfinished)
        wave = range(
            n_started, min(n_started + TREES_PER_WAVE, self._settings.n_estimators)
        )
        self._unfinished += [_Tree(tree_no, self._settings) for tree_no in wave]
        n_full_depth = sum(
            len(t.levels) == self._settings.max_depth for t in self._unfinished
        )
        self._request = replace(
            self._request,
            new_trees=tuple(self.finished[self.n_cached :]),
            growing=tuple(self._unfinished[n_full_depth:]),
            full_grown=tuple(self._unfinished[:n_full_depth]),
        )
        return self._request

    def absorb(self, updated_trees: Iterator[_Tree]) -> None:
        """Consume this ensemble's updated trees from the pass results, in request order."""
        self._unfinished = [next(updated_trees) for _ in self._request.growing]
        self.finished += [next(updated_trees) for _ in self._request.full_grown]


def fit_boosted_trees(
    train: DataFrame,
    settings: BoostingSettings,
    id_column: str = "row_id",
    fold: Column | None = None,
    held_out: Sequence[int | None] = (None,),
) -> list[BoostedTrees]:
    """Fit one ensemble per entry of ``held_out``, on the rows outside that ``fold``.

    All ensembles share the same passes, and positive rows are weighted to balance the classes.
    Return an empty list unless every training set contains both values of ``label``.
    """
    return _fit(train, [settings] * len(held_out), id_column, fold, held_out)


def fit_boosted_grid(
    train: DataFrame, grid: Sequence[BoostingSettings], id_column: str = "row_id"
) -> list[BoostedTrees]:
    """Fit one ensemble per grid entry as in :func:`fit_boosted_trees`, sharing the same passes."""
    return _fit(train, grid, id_column, None, [None] * len(grid))


def _fit(
    train: DataFrame,
    grid: Sequence[BoostingSettings],
    id_column: str,
    fold: Column | None,
    held_out: Sequence[int | None],
) -> list[BoostedTrees]:
    features_df = train.select(
        *(value.alias(name) for value, name in zip(model_inputs(), FEATURES)),
        "label",
        (lit(NO_FOLD) if fold is None else fold).cast("tinyint").alias("fold"),
        F.hash(id_column).alias("row_hash"),
    )
    class_stats = _compute_class_stats(features_df, held_out)
    if len(class_stats) < 2 or not all(
        size for row in class_stats for size in row.sizes
    ):
        return []
    negatives, positives = class_stats
    weights = np.divide(negatives.sizes, positives.sizes).tolist()
    ensembles = list(map(_Ensemble, held_out, weights, grid))
    cuts = [np.union1d(*pair) for pair in zip(negatives.quantiles, positives.quantiles)]
    total_rows = sum(negatives.sizes + positives.sizes)
    n_passes = max(
        math.ceil(s.n_estimators / TREES_PER_WAVE) + s.max_depth for s in grid
    )
    _boost(_blocks(features_df, cuts, len(ensembles), total_rows), ensembles, n_passes)
    return [
        BoostedTrees(
            0.0,
            tuple(
                node
                for i, tree in enumerate(e.finished)
                for node in tree.nodes(i, cuts)
            ),
            tuple(
                sum(
                    (tree.gains for tree in e.finished), np.zeros(len(FEATURES))
                ).tolist()
            ),
        )
        for e in ensembles
    ]


def _compute_class_stats(rows: DataFrame, held_out: Sequence[int | None]) -> list[Row]:
    """Return per-label row counts outside each fold (``sizes``) and feature ``quantiles``.

    The classes are weighted equally, so each supplies half of the candidate split thresholds.
    """
    probs = ", ".join(f"{step / (BINS // 2)}D" for step in range(1, BINS // 2))
    quantiles = (
        percentile_approx(x, expr(f"array({probs})"), 10 * BINS) for x in FEATURES
    )
    sizes = (count_if(~col("fold").eqNullSafe(fold)) for fold in held_out)
    agg_exprs = F.array(*sizes).alias("sizes"), F.array(*quantiles).alias("quantiles")
    return sorted(rows.groupBy("label").agg(*agg_exprs).collect())


def _blocks(
    rows: DataFrame, cuts: Sequence[np.ndarray], n_ensembles: int, work: int
) -> RDD:
    """Bin rows into compact blocks, using an RDD to avoid query planning on every short pass."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(math.ceil(work / MIN_ROWS_PER_TASK), n_cores)
    if rows.rdd.getNumPartitions() <= n_cores:
        rows = rows.repartition(n_partitions, "row_hash")

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.Table.from_batches, batched(batches, ARROW_BATCHES_PER_BLOCK)
        ):
            *features, label, fold, row_hash = (
                column.to_numpy() for column in table.columns
            )
            bins = np.uint8(
                [edges.searchsorted(x, "right") for edges, x in zip(cuts, features)]
            )
            arrays = (bins, label.astype(bool), fold, row_hash.view(np.uint32))
            yield pa.record_batch({"arrays": [pickle.dumps(arrays)]})

    def decode_block(row: Sequence[bytes]) -> _Block:
        bins, *other_arrays = pickle.loads(row[0])
        return _Block(
            bins, *other_arrays, margins=np.zeros((n_ensembles, bins.shape[1]))
        )

    rdd = rows.mapInArrow(encode_blocks, "arrays binary").rdd
    max_tasks = math.ceil(work / MAX_ROWS_PER_TASK / n_cores) * n_cores
    return (rdd.coalesce(max_tasks) if rdd.getNumPartitions() > max_tasks else rdd).map(
        decode_block
    )


def _boost(blocks: RDD, ensembles: Sequence[_Ensemble], n_passes: int) -> None:
    """Run all boosting passes. Lost cache blocks are recomputed deterministically from lineage."""
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for _ in range(n_passes):
            requests = [ensemble.next_request() for ensemble in ensembles]
            if len(requests[0].new_trees) >= PASSES_PER_REFRESH * TREES_PER_WAVE:
                refreshed_rdd = cached_rdds[-1].map(partial(_update_margins, requests))
                cached_rdds.append(refreshed_rdd.persist(StorageLevel.MEMORY_AND_DISK))
                requests = [replace(request, new_trees=()) for request in requests]
                for ensemble in ensembles:
                    ensemble.n_cached = len(ensemble.finished)
            updated_trees = iter(_run_pass(cached_rdds[-1], requests))
            for ensemble in ensembles:
                ensemble.absorb(updated_trees)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _update_margins(requests: Sequence[_PassRequest], block: _Block) -> _Block:
    margins = [
        r.margin(block.bins, margin) for r, margin in zip(requests, block.margins)
    ]
    return replace(block, margins=np.array(margins))


def _run_pass(blocks: RDD, requests: Sequence[_PassRequest]) -> list[_Tree]:
    """Run one pass over the data and return the updated trees in request order."""
    subtotals = blocks.mapPartitionsWithIndex(partial(_compute_subtotals, requests))
    n_partitions = blocks.getNumPartitions()
    if n_partitions > 1:
        n_steps = sum(len(request.steps()) for request in requests)
        n_reducers = min(
            math.ceil(n_partitions * len(requests) / TASKS_PER_REDUCER), n_steps
        )
        subtotals = subtotals.repartitionAndSortWithinPartitions(
            n_reducers, itemgetter(0)
        )
    trees_rdd = subtotals.mapPartitions(partial(_advance, requests))
    trees_by_step = trees_rdd.collectAsMap()
    # Otherwise each pass's shuffle files stay on disk until the driver runs garbage collection.
    trees_rdd.cleanShuffleDependencies()
    return [
        tree for step_no in sorted(trees_by_step) for tree in trees_by_step[step_no]
    ]


def _compute_subtotals(
    requests: Sequence[_PassRequest], task: int, blocks: Iterable[_Block]
) -> list[_Subtotal]:
    totals: list[_Sums] = []
    for block in blocks:
        block_sums = [
            s for r, m in zip(requests, block.margins) for s in r.answer(block, m)
        ]
        totals = list(map(_add, totals, block_sums)) if totals else block_sums
    return [((step_no, task), sums) for step_no, sums in enumerate(totals)]


def _advance(
    requests: Sequence[_PassRequest], subtotals: Iterable[_Subtotal]
) -> Iterator[tuple[int, list[_Tree]]]:
    """Merge subtotals by step and update the trees. Sorted input keeps rounding deterministic."""
    steps = [step for request in requests for step in request.steps()]
    for step_no, group in groupby(subtotals, lambda subtotal: subtotal[0][0]):
        yield step_no, steps[step_no](reduce(_add, (sums for _, sums in group)))


def _add(first: _Sums, second: _Sums) -> _Sums:
    return [a + b for a, b in zip(first, second)]
