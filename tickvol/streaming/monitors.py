"""Monitoring tables built from logs that may contain out-of-order and duplicate rows."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tickvol.frames import cached, materialize
from tickvol.functions.divergence import population_stability_index
from tickvol.functions.histograms import sum_counts_elementwise, total_count
from tickvol.functions.times import HOUR, instant, period_start, seconds_between
from tickvol.operators import drift, slo
from tickvol.operators.requests import LATENCY_BUCKETS, is_success
from tickvol.schemas import FEATURES
from tickvol.sources import files
from tickvol.sources.tables import (
    ProcessedIdLog,
    MergeTable,
    by_day,
    hash_partition_layout,
    by_hour,
    read_or_empty,
    save,
)
from tickvol.streaming.job import Counts, StreamJob

# Freshness thresholds: exclusive upper bounds on the seconds since an instance's last success.
GREEN_SECONDS = 60
YELLOW_SECONDS = 300


class CountingJob(StreamJob):
    """Merges each micro-batch into a counts table exactly once, including late rows."""

    keys: Sequence[str]
    table: MergeTable

    @abstractmethod
    def count(self, df: DataFrame) -> DataFrame:
        """Compute additive counts for new rows, grouped by ``keys``."""

    @abstractmethod
    def sums(self) -> list[Column]:
        """Return the aggregate expressions that sum the partial counts."""

    @abstractmethod
    def derive(self, totals: DataFrame) -> DataFrame:
        """Add the stored columns that are derived from the counts."""

    def process(self, batch_df: DataFrame, batch_id: int) -> Counts | None:
        increments = self.count(batch_df).withColumn("last_batch", lit(batch_id))
        self.table.merge(materialize(increments), self._add)

    def _add(self, existing: DataFrame, increments: DataFrame) -> DataFrame:
        """Merge increments idempotently, using ``last_batch`` to skip those already applied."""
        pending = increments.join(existing, [*self.keys, "last_batch"], "left_anti")
        return self.derive(
            existing.select(*increments.columns)
            .unionByName(pending)
            .groupBy(*self.keys)
            .agg(*self.sums(), F.max("last_batch").alias("last_batch"))
        )


class DistinctCountingJob(CountingJob):
    """Deduplicates log rows within and across batches before counting them.

    Duplicates share the same ``ts``, so a batch is checked only against the processed IDs in its
    own hourly partitions.
    """

    id_column: str

    def process(self, batch_df: DataFrame, batch_id: int) -> Counts:
        layout = by_hour("ts")
        hour_counts = layout.partitions_of(batch_df)
        processed_ids = ProcessedIdLog(
            self.spark, f"{self.output}/seen", self.id_column, layout
        )
        with cached(
            processed_ids.unseen(batch_df.distinct(), hour_counts, batch_id)
        ) as new_rows:
            super().process(new_rows, batch_id)
            processed_ids.add(new_rows, batch_id)
        return {"n_rows": sum(hour_counts.values())}


class SloWindowJob(DistinctCountingJob):
    """Maintains the rolling error ratio and P95 latency in the ``windows`` table."""

    id_column = "request_id"
    keys = ("window_start",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            f"{slo.WINDOW_COUNTS_SCHEMA}, error_ratio double, error_slo_met boolean, p95_s double, "
            "latency_slo_met boolean, last_batch bigint"
        )
        self.table = MergeTable(
            spark, f"{output}/windows", schema, by_day("window_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "ts", "status_code", "latency_s")

    def count(self, df: DataFrame) -> DataFrame:
        return slo.window_counts(df)

    def sums(self) -> list[Column]:
        return [
            *(F.sum(name).alias(name) for name in ("n_requests", "n_errors", "n_slow")),
            sum_counts_elementwise("latency_counts", LATENCY_BUCKETS).alias(
                "latency_counts"
            ),
        ]

    def derive(self, totals: DataFrame) -> DataFrame:
        return slo.with_objectives(totals)

    def result(self) -> DataFrame:
        return self.table.read().drop("n_slow", "latency_counts", "last_batch")


class FeatureDriftJob(DistinctCountingJob):
    """Maintains each live feature's population stability index (PSI) in the ``hours`` table."""

    id_column = "prediction_id"
    keys = ("hour_start", "column_no")

    def __init__(
        self, spark: SparkSession, output: str, training_df: DataFrame
    ) -> None:
        """Save the deciles of ``training_df`` on the first run and reuse them on restart."""
        super().__init__(spark, output)
        if not files.exists(spark, f"{output}/deciles/_SUCCESS"):
            edges = drift.decile_edges(training_df, FEATURES)
            counts = drift.decile_counts(training_df, FEATURES, edges)
            save(
                edges.join(counts, "column_no", "left").repartition(1),
                output,
                "deciles",
            )
        self._deciles = read_or_empty(
            spark,
            f"{output}/deciles",
            f"{drift.DECILE_EDGES_SCHEMA}, counts array<bigint>",
        )
        schema = (
            "hour_start timestamp, feature_name string, n_values bigint, psi double, "
            "column_no int, counts array<bigint>, last_batch bigint"
        )
        self.table = MergeTable(spark, f"{output}/hours", schema, by_day("hour_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "prediction_id", "ts", *(f"features.{name}" for name in FEATURES)
        )

    def count(self, df: DataFrame) -> DataFrame:
        hourly = df.withColumn("hour_start", period_start("ts", HOUR))
        return drift.decile_counts(hourly, FEATURES, self._deciles, ["hour_start"])

    def sums(self) -> list[Column]:
        return [sum_counts_elementwise("counts", drift.BINS).alias("counts")]

    def derive(self, totals: DataFrame) -> DataFrame:
        baseline = self._deciles.selectExpr(
            "column_no", "column_name AS feature_name", "counts AS training_counts"
        )
        return totals.join(broadcast(baseline), "column_no").withColumns(
            {
                "n_values": total_count("counts"),
                "psi": population_stability_index("training_counts", "counts"),
            }
        )

    def result(self) -> DataFrame:
        return self.table.read().select("hour_start", "feature_name", "n_values", "psi")


class InstanceStatusJob(StreamJob):
    """Upserts each instance's active model and last success time into the ``instances`` table.

    All aggregates are maxima, so out-of-order and duplicate rows do not affect the result.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "instance_name string, model_var string, model_version string, loaded_from string, "
            "last_success_ts timestamp, last_request_ts timestamp"
        )
        self._table = MergeTable(
            spark, f"{output}/instances", schema, hash_partition_layout("instance_name")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        model = struct("model_var", "model_version", "loaded_from")
        sort_key = when(isnotnull("model_version"), struct("ts", "request_id"))
        return (
            stream.groupBy("instance_name")
            .agg(
                max_by(model, sort_key).alias("model"),
                F.max(when(is_success(), col("ts"))).alias("last_success_ts"),
                F.max("ts").alias("last_request_ts"),
            )
            .select("instance_name", "model.*", "last_success_ts", "last_request_ts")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(materialize(batch_df), ["instance_name"])

    def result(self) -> DataFrame:
        """Return each instance with the age of its last success as of the latest request."""
        instances = self._table.read()
        (as_of_micros,) = instances.agg(F.max(unix_micros("last_request_ts"))).first()
        age = seconds_between("last_success_ts", instant(as_of_micros))
        freshness = when(age < GREEN_SECONDS, "green").when(
            age < YELLOW_SECONDS, "yellow"
        )
        return instances.withColumns(
            {"age_s": age, "freshness": freshness.otherwise("red")}
        ).drop("last_request_ts")
