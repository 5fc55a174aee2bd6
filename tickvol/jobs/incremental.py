"""Incremental training set updates that stay exact with arbitrarily late-arriving ticks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.errors import JobError
from tickvol.frames import broadcast_if_small, materialize
from tickvol.functions.numeric import holds
from tickvol.functions.times import DAY, SECOND, floor_to, instant, utc_day
from tickvol.operators.features import training_set
from tickvol.operators.timeline import MIN_CHUNK
from tickvol.schemas import QUANTITY_COLUMNS, QUOTE_COLUMNS, feature_schema
from tickvol.sources import files
from tickvol.sources.tables import (
    PartitionLayout,
    MergeTable,
    by_day,
    partition_overwrite_writer,
    read_partitions,
    list_partition_values,
)

# A time bucket (the "cell" column) covers 15 minutes of one product and never spans partitions.
TIME_BUCKET_LENGTH = MIN_CHUNK
TIME_BUCKET_KEYS = ["product_id", "cell"]
_FLAGS = ("is_changed", "is_needed")
_WINDOW_ASC = "OVER (PARTITION BY product_id ORDER BY cell)"
_WINDOW_DESC = "OVER (PARTITION BY product_id ORDER BY cell DESC)"


class IncrementalTrainingSet:
    """An incrementally updated ``features`` table, stored with its source ticks and load manifests.

    A small index stores the first timestamp and last tick of each time bucket. It identifies the
    buckets a load can change and the tick preceding them, so a load reads and rewrites only the
    partitions containing those buckets. Partitions are daily unless another time-based ``layout``
    is given.

    The index is partitioned the same way, and the ``last_ticks`` table snapshots each product's
    last tick as of the end of each partition. One snapshot replaces a scan of all earlier index
    partitions, so the cost of a load depends on how late its ticks are, not on the table's age.

    A load writes the affected partitions once, without staging, because they can be recovered from
    the stored ticks. While the overwrite is pending, readers recompute their rows from the ticks.
    If the load is interrupted, the next load rebuilds them the same way.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        config: Config = DEFAULTS,
        id_column: str = "tick_id",
        layout: Callable[[str], PartitionLayout] = by_day,
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._config = config
        self._id = id_column
        self._tick_columns = [
            id_column,
            "ts",
            "product_id",
            "sequence_num",
            *QUOTE_COLUMNS,
            *QUANTITY_COLUMNS,
        ]
        self._tick_schema = feature_schema(
            id_column, (*QUOTE_COLUMNS, *QUANTITY_COLUMNS)
        )
        self._layout = layout("ts")
        schema = feature_schema(id_column)
        self.table = MergeTable(spark, f"{base_dir}/features", schema, self._layout)
        self._pending = f"{base_dir}/features.merge/replacing.json"

    def read(self) -> DataFrame:
        """Read the current training set, recomputing partitions with a pending overwrite."""
        if not (pending := files.read_json(self._spark, self._pending)):
            return self.table.read()
        committed = self.table.read(set(self.table.partitions()) - set(pending))
        return committed.unionByName(self._rebuilt(pending))

    def merge_daily_loads(self, ticks: DataFrame) -> None:
        """Merge one load per UTC day of ``received_at``, in chronological order.

        ``ticks`` must contain every tick received so far on the days it covers. A day is merged
        again only if its tick count has increased.
        """
        received_at = col("received_at")
        days = ticks.groupBy(
            floor_to(unix_micros(received_at), DAY), utc_day(received_at)
        ).count()
        for start, day, n_ticks in sorted(days.collect()):
            day_filter = received_at.between(instant(start), instant(start + DAY - 1))
            self.merge(ticks.where(day_filter), day, version=n_ticks)

    def merge(self, ticks: DataFrame, load_id: str, version: int = 0) -> list[str]:
        """Merge the ticks under ``load_id`` and return the rewritten partitions.

        An interrupted load is safe to retry. A completed load is reapplied only with a higher
        ``version``, which must include the ticks from its earlier versions.
        """
        path = f"{self._folder}/loads/{load_id}.json"
        manifest = files.read_json(self._spark, path)
        if manifest and manifest["version"] > version:
            raise JobError(
                f"a fuller version of the load {load_id} has already been merged"
            )
        if pending := files.read_json(self._spark, self._pending):
            self._replace(pending, lambda df: df.limit(0), self._rebuilt(pending))
        if not manifest or manifest["version"] < version:
            manifest = {"version": version, "rewritten": self._apply(ticks, load_id)}
            files.write_json(self._spark, path, manifest)
        return manifest["rewritten"]

    def _apply(self, ticks: DataFrame, load_id: str) -> list[str]:
        first_period, lookback_period = self._earliest_periods(ticks)
        if first_period is None:
            return []
        self._store_ticks(ticks, load_id)
        periods = list_partition_values(self._spark, f"{self._folder}/index", "period")
        index = self._index_since(lookback_period, periods)
        self._note_last_ticks(
            index, [period for period in periods if period >= first_period]
        )
        return self._recompute(
            materialize(self._affected_cells(index, col("load") == load_id))
        )

    def _earliest_periods(self, ticks: DataFrame) -> Row:
        """Return the partitions of the first tick and the earliest bucket needed for lookback."""
        lookback = (
            self._config.prediction_horizon + self._config.window_size
        ) * SECOND + TIME_BUCKET_LENGTH
        start = ticks.agg(F.min(unix_micros("ts")).alias("start"))
        bounds = start.select(
            explode(array("start", col("start") - lookback)).alias("micros")
        )
        timestamps = bounds.select(timestamp_micros("micros").alias("ts"))
        return timestamps.agg(
            F.max(self._layout.value), F.min(self._layout.value)
        ).first()

    def _store_ticks(self, ticks: DataFrame, load_id: str) -> None:
        load_ticks = ticks.select(
            *self._tick_columns,
            self._layout.value.alias("period"),
            lit(load_id).alias("load"),
        )
        partition_overwrite_writer(load_ticks, "period", "load").parquet(
            f"{self._folder}/ticks"
        )
        index = load_ticks.groupBy("period", "load", "product_id", _time_bucket()).agg(
            F.min(unix_micros("ts")).alias("first_micros"),
            max_by(struct(*self._tick_columns), self._order()).alias("last_tick"),
        )
        partition_overwrite_writer(index, "period", "load").parquet(
            f"{self._folder}/index"
        )

    def _index_since(self, start_period: str, periods: Sequence[str]) -> DataFrame:
        """Read the index from ``start_period`` onward, plus each product's latest prior entry."""
        schema = (
            "product_id string, cell bigint, first_micros bigint, "
            f"last_tick struct<{self._tick_schema}>, period string, load string"
        )

        def read_table(name: str, values: Sequence[str]) -> DataFrame:
            return read_partitions(
                self._spark, f"{self._folder}/{name}", schema, "period", values
            )

        pos = bisect_left(periods, start_period)
        return read_table("index", periods[pos:]).union(
            read_table("last_ticks", periods[:pos][-1:])
        )

    def _note_last_ticks(self, index: DataFrame, periods: list[str]) -> None:
        """Snapshot each product's latest index entry as of the end of each of the ``periods``."""
        entry = struct("product_id", "cell", "first_micros", "last_tick", "load")
        latest_entries = index.groupBy("product_id", "period").agg(
            max_by(entry, self._order("last_tick.")).alias("entry")
        )
        next_period = expr(
            "lead(period) OVER (PARTITION BY product_id ORDER BY period)"
        )
        forward_fill_periods = F.filter(
            lit(periods),
            lambda period: (period >= col("period"))
            & ~holds(period >= col("following")),
        )
        snapshots = latest_entries.withColumn("following", next_period).select(
            "entry.*", explode(forward_fill_periods).alias("period")
        )
        partition_overwrite_writer(snapshots, "period").parquet(
            f"{self._folder}/last_ticks"
        )

    def _affected_cells(self, index: DataFrame, is_new: Column) -> DataFrame:
        """Flag the buckets to recompute (``is_changed``) and to read as input (``is_needed``).

        ``predecessor`` is the previous bucket's last tick if that bucket is not read.
        """
        window = self._config.window_size * SECOND
        horizon = self._config.prediction_horizon * SECOND
        sort_key = self._order("last_tick.")
        # The windows below have one row per bucket, so they scale with time span, not tick rate.
        buckets = (
            index.repartition("product_id")
            .groupBy(*TIME_BUCKET_KEYS)
            .agg(
                F.min("first_micros").alias("first"),
                F.max(unix_micros("last_tick.ts")).alias("last"),
                F.min(when(is_new, col("first_micros"))).alias("first_new"),
                max_by(is_new, sort_key).alias("ends_new"),
                max_by("last_tick", sort_key).alias("last_tick"),
            )
        )
        derived_columns = {
            "follows_new": f"lag(ends_new) {_WINDOW_ASC}",
            # Price returns change from a bucket's first new tick onward, and at the tick
            # immediately after a new one.
            "changed_from": "if(follows_new, first, first_new)",
            "changed_to": "if(first_new IS NOT NULL, last, if(follows_new, first, NULL))",
            "is_changed": _is_near_range("changed_from", "changed_to", horizon, window),
            "is_needed": _is_near_range(
                "if(is_changed, first, NULL)",
                "if(is_changed, last, NULL)",
                window,
                horizon,
            ),
            "predecessor": f"lag(if(is_needed, NULL, last_tick)) {_WINDOW_ASC}",
            "ts": "last_tick.ts",
        }
        for name, expression in derived_columns.items():
            buckets = buckets.withColumn(name, expr(expression))
        flags = (holds(col(name)).alias(name) for name in _FLAGS)
        return buckets.select(
            *TIME_BUCKET_KEYS, *flags, "predecessor", self._layout.value.alias("period")
        )

    def _recompute(self, buckets: DataFrame) -> list[str]:
        changes = _Changes(buckets, self._layout.value)
        if changes.rewritten:
            self._replace(
                changes.rewritten, changes.unchanged, self._fresh_rows(changes)
            )
        return changes.rewritten

    def _replace(
        self,
        periods: list[str],
        retain_fn: Callable[[DataFrame], DataFrame],
        updates: DataFrame,
    ) -> None:
        files.write_json(self._spark, self._pending, periods)
        self.table.overwrite(periods, retain_fn, updates)
        files.write_json(self._spark, self._pending, [])

    def _rebuilt(self, periods: list[str]) -> DataFrame:
        """Recompute all rows of the given partitions from the stored ticks."""
        _, lookback_period = self._earliest_periods(self._stored_ticks(periods))
        indexed_periods = list_partition_values(
            self._spark, f"{self._folder}/index", "period"
        )
        index = self._index_since(lookback_period, indexed_periods)
        buckets = self._affected_cells(index, col("period").isin(periods))
        features = self._fresh_rows(_Changes(materialize(buckets), self._layout.value))
        return features.where(self._layout.value.isin(periods))

    def _fresh_rows(self, changes: _Changes) -> DataFrame:
        """Recompute the rows of the changed buckets from all ticks they depend on."""
        ticks = changes.needed(self._stored_ticks(changes.read)).unionByName(
            changes.predecessors
        )
        features = training_set(
            ticks.where("product_id IS NOT NULL"), self._config, self._id
        )
        return changes.changed(features)

    def _stored_ticks(self, periods: Collection[str]) -> DataFrame:
        path = f"{self._folder}/ticks"
        return read_partitions(self._spark, path, self._tick_schema, "period", periods)

    def _order(self, prefix: str = "") -> Column:
        return struct(*(prefix + name for name in ("ts", "sequence_num", self._id)))


class _Changes:
    """A load's change set: the partitions ``read`` and ``rewritten``, with filters for their rows.

    A load changes nearly all buckets in its own partition and very few in earlier ones. Rows are
    joined only with the buckets that differ from their partition's majority. These are usually few
    enough to broadcast, regardless of the total bucket count.
    """

    def __init__(self, buckets: DataFrame, period: Column) -> None:
        flag_rates = (avg(col(name).cast("int")) for name in _FLAGS)
        period_stats = buckets.groupBy("period").agg(*flag_rates).collect()
        self.read = [name for name, _, needed_rate in period_stats if needed_rate]
        self.rewritten = sorted(
            name for name, changed_rate, _ in period_stats if changed_rate
        )
        boundary_buckets = buckets.where("is_needed AND predecessor IS NOT NULL")
        self.predecessors = boundary_buckets.select("predecessor.*")

        mostly_changed = [
            name for name, changed_rate, _ in period_stats if changed_rate > 0.5
        ]
        is_mostly_changed = col("period").isin(mostly_changed)
        is_exception = when(is_mostly_changed, ~col("is_changed")).otherwise(
            col("is_needed")
        )
        self._exceptions = broadcast_if_small(
            buckets.where(is_exception).select(*TIME_BUCKET_KEYS, *_FLAGS)
        )
        self._by_default = period.isin(mostly_changed)

    def needed(self, df: DataFrame) -> DataFrame:
        return self._having(df, "is_needed", True)

    def changed(self, df: DataFrame) -> DataFrame:
        return self._having(df, "is_changed", True)

    def unchanged(self, df: DataFrame) -> DataFrame:
        return self._having(df, "is_changed", False)

    def _having(self, df: DataFrame, flag_col: str, value: bool) -> DataFrame:
        flagged = df.select("*", _time_bucket()).join(
            self._exceptions, TIME_BUCKET_KEYS, "left"
        )
        return flagged.where(coalesce(flag_col, self._by_default) == value).select(
            *df.columns
        )


def _is_near_range(start: str, end: str, pad_before: int, pad_after: int) -> str:
    """Build a SQL predicate for buckets overlapping a padded [start, end] range of their product."""
    overlaps_preceding = f"first <= max({end}) {_WINDOW_ASC} + {pad_after}"
    return f"{overlaps_preceding} OR last >= min({start}) {_WINDOW_DESC} - {pad_before}"


def _time_bucket() -> Column:
    return floor_to(unix_micros("ts"), TIME_BUCKET_LENGTH).alias("cell")
