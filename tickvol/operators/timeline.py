"""Sliding time windows per product in one shuffle, without confining a product to one task.

Rows are partitioned by product and time chunk. Each chunk also gets a copy of the neighbouring
rows that its windows overlap, plus the last row before those, regardless of age. All further
processing is local to a chunk. Skewed chunks, the rare ones that hold a large share of the table,
are split further across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tickvol.frames import materialize, create_local_df, with_sql
from tickvol.functions.aggregates import Aggregate, Frame, Last
from tickvol.functions.times import MINUTE
from tickvol.operators.running import balanced_slices, with_running_aggregates
from tickvol.session import get_shuffle_partitions

MIN_CHUNK = 15 * MINUTE
# Chunk length as a multiple of the window span, which bounds the fraction of replicated rows.
CHUNK_TO_OVERLAP_RATIO = 7
BURST_ROWS = 250_000
CHUNK_KEY = ("product_id", "chunk")


def get_chunk_length(window_span: int) -> int:
    """Return the chunk length in microseconds for a window span (lookback plus lookahead)."""
    return max(MIN_CHUNK, CHUNK_TO_OVERLAP_RATIO * window_span)


@dataclass(frozen=True)
class Timeline:
    """Window operations on rows that :func:`apply_over_timeline` has partitioned into chunks.

    Spark recomputes a sliding frame for every row, which is quadratic in the tick rate. Here time
    is divided into blocks of the window's length, so any window is a suffix of one block plus a
    prefix of the next. Both are running aggregates, and the cost per row is constant.

    For example, the minute before 10:01:20 is block 10:01 up to second 20, plus block 10:00 after
    second 20. For the latter, the rows of 10:00 are replicated into block 10:01, which is sorted by
    descending offset: at second 20, the running aggregate over the replicas covers just that suffix.
    """

    order: tuple[str, ...]
    in_burst: bool = False

    def before(self, rows: DataFrame, aggregates: Mapping[str, Aggregate]) -> DataFrame:
        """Add aggregates over the preceding rows in the chunk."""
        return self._running(rows, (), self.order, aggregates, Frame.BEFORE_ROW)

    def trailing(
        self, rows: DataFrame, width: int, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Add aggregates over the current row and preceding rows less than ``width`` earlier."""
        blocks_df = with_sql(rows, {"_block": _floor_sql("micros", width)})
        partial_df = self._running(
            blocks_df, ["_block"], self.order, aggregates, Frame.THROUGH_ROW
        )
        return self._add_neighbour(
            partial_df, width, f"-pmod(micros, {width})", aggregates
        )

    def leading(
        self, rows: DataFrame, width: int, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Add aggregates over rows with a strictly later timestamp, at most ``width`` ahead."""
        offset = f"pmod(micros, {width})"
        blocks_df = with_sql(
            rows, {"_block": _floor_sql("micros", width), "_turn": f"-{offset}"}
        )
        partial_df = self._in_turn(blocks_df, aggregates)
        return self._add_neighbour(
            partial_df, -width, f"{offset} - int(_lent)", aggregates
        )

    def _add_neighbour(
        self,
        rows: DataFrame,
        shift: int,
        sort_expr: str,
        aggregates: Mapping[str, Aggregate],
    ) -> DataFrame:
        """Replicate each row to the block ``shift`` away and aggregate it into rows sorted after it."""
        exploded_df = with_sql(rows, {"_lent": "explode(array(false, true))"})
        shifted_df = with_sql(
            exploded_df,
            {"_block": f"_block + if(_lent, {shift}, 0)", "_turn": sort_expr},
        )
        replica_aggs = {
            f"_borrowed_{name}": agg.where("_lent") for name, agg in aggregates.items()
        }
        merge_exprs = {
            name: (
                agg.merge(replica_name, name)
                if shift > 0
                else agg.merge(name, replica_name)
            )
            for (name, agg), replica_name in zip(aggregates.items(), replica_aggs)
        }
        partials_df = self._in_turn(shifted_df, replica_aggs).where("NOT _lent")
        return with_sql(partials_df, merge_exprs).drop(
            "_block", "_turn", "_lent", *replica_aggs
        )

    def _in_turn(
        self, rows: DataFrame, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        order_by = ("_turn", self.order[-1])
        return self._running(rows, ["_block"], order_by, aggregates, Frame.BEFORE_TIES)

    def _running(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        aggregates: Mapping[str, Aggregate],
        frame: Frame,
    ) -> DataFrame:
        keys = [*partition_by, *CHUNK_KEY]
        if not self.in_burst:
            return with_running_aggregates(rows, keys, order_by, aggregates, frame)
        rows = materialize(rows)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        return with_running_aggregates(
            rows,
            keys,
            order_by,
            aggregates,
            frame,
            balanced_slices(rows, order_by),
            num_partitions,
        )


def apply_over_timeline(
    rows: DataFrame,
    tie_breakers: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    back: int = 0,
    ahead: int = 0,
    predecessor: str | None = None,
) -> DataFrame:
    """Apply ``transform`` as if each product's rows were in a single time-ordered partition.

    ``rows`` must have ``product_id``, ``ts`` and the integer ``tie_breakers``. ``transform`` gets
    ``ts`` as ``micros`` and may look ``back`` and ``ahead`` that many microseconds. If the SQL
    condition ``predecessor`` is given, its input also includes the last earlier row matching it.
    """
    length = get_chunk_length(back + ahead)
    order_by = ("micros", *tie_breakers)
    micros_df = rows.selectExpr("* EXCEPT (ts)", "unix_micros(ts) AS micros")
    first = _floor_sql(f"micros - {ahead}", length)
    last = _floor_sql(f"micros + {back}", length)
    chunked_df = _explode_chunks(micros_df, first, last, length)
    ranges_df = _stretches(micros_df, first, last, order_by, predecessor)
    skewed_keys_df = _find_skewed_chunks(
        _explode_chunks(ranges_df, "first_chunk", "segment", length)
    )
    if predecessor:
        chunked_df = chunked_df.unionByName(_get_chunk_predecessors(ranges_df, length))

    # AQE sizes partitions by bytes, which underestimates the compute cost of these windows.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if skewed_keys_df is None:
        result_df = transform(
            chunked_df.repartition(num_partitions, *CHUNK_KEY), Timeline(order_by)
        )
    else:
        unskewed_df = chunked_df.join(
            skewed_keys_df, list(CHUNK_KEY), "left_anti"
        ).repartition(num_partitions, *CHUNK_KEY)
        skewed_df = chunked_df.join(skewed_keys_df, list(CHUNK_KEY), "left_semi")
        skewed_result_df = transform(skewed_df, Timeline(order_by, in_burst=True))
        result_df = transform(unskewed_df, Timeline(order_by)).unionByName(
            skewed_result_df
        )
    originals_df = result_df.where(f"{_floor_sql('micros', length)} = chunk")
    return originals_df.selectExpr(
        "* EXCEPT (chunk, micros)", "timestamp_micros(micros) AS ts"
    )


def _floor_sql(micros: str, width: int) -> str:
    return f"({micros} - pmod({micros}, {width}))"


def _explode_chunks(rows: DataFrame, first: str, last: str, length: int) -> DataFrame:
    return with_sql(rows, {"chunk": f"explode(sequence({first}, {last}, {length}L))"})


def _stretches(
    rows: DataFrame,
    first: str,
    last: str,
    order_by: Sequence[str],
    condition: str | None,
) -> DataFrame:
    """Count rows (``size``) per product and chunk range, from ``first_chunk`` to ``segment``.

    If ``condition`` is given, the same scan finds each group's last matching ``row``, and the
    summary is materialized because it is then used twice.
    """
    keys = {"first_chunk": first, "segment": last}
    grouped = with_sql(rows, keys).groupBy("product_id", *keys)
    row_count = expr("count(*) AS size")
    if not condition:
        return grouped.agg(row_count)
    last_row = Last(f"struct({', '.join(rows.columns)})").where(condition)
    return materialize(
        grouped.agg(row_count, expr(f"{last_row.summary(order_by)} AS row"))
    )


def _get_chunk_predecessors(ranges_df: DataFrame, length: int) -> DataFrame:
    """For each chunk, return the product's last matching row that precedes all rows in the chunk.

    A segment spans from the start of one chunk's overlap to the start of the next one's. The last
    row as of its end is copied to the chunks that may begin in the product's next segment. The
    window has one row per segment, so its size depends on the time range and not on the tick rate.
    """
    over_clause = "OVER (PARTITION BY product_id ORDER BY segment)"
    last_rows_df = (
        ranges_df.groupBy("product_id", "segment")
        .agg(expr(f"{Last('row').summary(['first_chunk'])} AS row"))
        .selectExpr(
            "segment",
            f"last(row) IGNORE NULLS {over_clause} AS row",
            f"lead(segment) {over_clause} AS following",
        )
        .where("row IS NOT NULL")
    )
    first_chunk = f"greatest(segment + {length}, following - {length})"
    return _explode_chunks(last_rows_df, first_chunk, "following", length).select(
        "row.*", "chunk"
    )


def _find_skewed_chunks(ranges_df: DataFrame) -> DataFrame | None:
    """Find chunks exceeding ``BURST_ROWS`` and twice the mean partition size, replicas included.

    There are always fewer such chunks than shuffle partitions.
    """
    spark = ranges_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    sizes_df = ranges_df.groupBy(*CHUNK_KEY).agg(expr("sum(size) AS size"))
    largest = (
        sizes_df.where(f"size > {BURST_ROWS}")
        .orderBy("size", ascending=False)
        .take(num_partitions)
    )
    mean_partition_size = (
        ranges_df.agg(F.sum("size")).first()[0] / num_partitions if largest else 0
    )
    skewed_keys = [
        (row.product_id, row.chunk)
        for row in largest
        if row.size > 2 * mean_partition_size
    ]
    if not skewed_keys:
        return None
    return broadcast(
        create_local_df(spark, skewed_keys, "product_id string, chunk bigint")
    )
