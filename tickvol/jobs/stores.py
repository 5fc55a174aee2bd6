"""Upsert tables that keep the latest row per key, regardless of batch arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.frames import create_local_df
from tickvol.operators.cleaning import get_latest_feature_rows, with_target_origin
from tickvol.operators.runs import get_latest_metric_entries, nan_as_null
from tickvol.schemas import FEATURE_NUMERIC_COLUMNS, TABLE_SCHEMAS, build_columns_ddl
from tickvol.sources.tables import (
    MergeTable,
    by_day,
    hash_partition_layout,
    read_or_empty,
    save,
)

# Compact recent metrics once their row count reaches this fraction of the base table's.
COMPACTION_RATIO = 0.25


class FeatureStore:
    """Feature rows keyed by product and timestamp. Last write wins, but never nulls a target."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = (
            f"product_id string, ts timestamp, row_id bigint, {build_columns_ddl(FEATURE_NUMERIC_COLUMNS)}, "
            "target_row_id bigint"
        )
        self._table = MergeTable(spark, f"{base_dir}/features", schema, by_day("ts"))

    def merge(self, features_df: DataFrame) -> None:
        """Idempotently upsert a batch of feature rows."""
        self._table.merge(
            with_target_origin(features_df),
            lambda old, new: get_latest_feature_rows(old.unionByName(new)),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("target_row_id")


class LatestMetrics:
    """The latest value per run and metric. Late-arriving older entries are ignored.

    ``latest_metrics`` is hash-partitioned by run, so any merge would rewrite the whole table.
    Batches are instead appended to ``recent_metrics`` and merged on read. Compaction is deferred
    until enough rows accumulate to keep write amplification constant.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark, self._folder = spark, base_dir
        path = f"{base_dir}/latest_metrics"
        schema = TABLE_SCHEMAS["run_metrics"]
        self._table = MergeTable(spark, path, schema, hash_partition_layout("run_id"))

    def merge(self, metrics_df: DataFrame) -> None:
        """Idempotently upsert a batch of metric history entries."""
        get_latest_metric_entries(metrics_df).write.mode("append").parquet(
            f"{self._folder}/recent_metrics"
        )
        if self._recent().count() >= COMPACTION_RATIO * self._table.read().count():
            self.compact()

    def compact(self) -> None:
        """Compact recent entries into the table. An interruption leaves only harmless duplicates."""
        self._table.merge(
            self._recent(),
            lambda old, new: get_latest_metric_entries(old.unionByName(new)),
        )
        save(
            create_local_df(self._spark, [], TABLE_SCHEMAS["run_metrics"]),
            self._folder,
            "recent_metrics",
        )

    def read(self) -> DataFrame:
        return nan_as_null(
            get_latest_metric_entries(self._table.read().unionByName(self._recent()))
        )

    def _recent(self) -> DataFrame:
        return read_or_empty(
            self._spark, f"{self._folder}/recent_metrics", TABLE_SCHEMAS["run_metrics"]
        )
