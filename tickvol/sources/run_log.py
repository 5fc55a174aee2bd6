"""Run registry stored as three append-only Parquet tables in a single directory."""

from __future__ import annotations

import math
import threading
import time
import uuid
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, create_map, explode, lit, md5

from tickvol.frames import create_local_df
from tickvol.operators.runs import Registry
from tickvol.schemas import TABLE_SCHEMAS
from tickvol.sources import files
from tickvol.sources.tables import load, table_path

# Writers to the same Parquet path share a staging directory, so appends must be serialized.
_APPEND_LOCK = threading.Lock()


def load_registry(spark: SparkSession, registry_dir: str) -> Registry:
    """Load the registry tables from ``registry_dir``."""
    table_names = ("model_runs", "run_attributes", "run_metrics")
    return Registry(*(load(spark, registry_dir, name) for name in table_names))


def get_artifact_dir(registry_dir: str, run_id: str) -> str:
    """Return the directory that stores the run's copy of the model."""
    return f"{registry_dir}/artifacts/{run_id}"


class Run:
    """A training run, timed from its creation until it is recorded.

    If ``after`` is given, the start time is strictly later than that run's, so it sorts as newer.
    """

    def __init__(
        self, experiment_name: str, run_name: str, after: Run | None = None
    ) -> None:
        self.run_id = uuid.uuid4().hex
        self._experiment_name = experiment_name
        self._run_name = run_name
        self._start_time = (
            max(_now_millis(), after._start_time + 1) if after else _now_millis()
        )

    def record(
        self, registry_dir: str, params: Mapping[str, object], metrics: DataFrame
    ) -> None:
        """Append the finished run; ``metrics`` must have ``metric_key`` and ``metric_value``.

        ``model_runs`` is written last, so readers never see a run without its params and metrics.
        """
        spark = metrics.sparkSession
        end_time = _now_millis()
        attributes = (
            (self.run_id, "param", key, str(value)) for key, value in params.items()
        )
        run_row = (
            *(
                self.run_id,
                self._experiment_id(spark, registry_dir),
                self._experiment_name,
            ),
            *(self._run_name, spark.sparkContext.sparkUser(), "FINISHED"),
            *(self._start_time, end_time, "active"),
        )
        tables = {
            "run_metrics": metrics.select(
                lit(self.run_id).alias("run_id"),
                "metric_key",
                coalesce("metric_value", lit(float("nan"))).alias("metric_value"),
                lit(end_time).alias("logged_at"),
                lit(0).alias("step"),
            ),
            "run_attributes": create_local_df(
                spark, attributes, TABLE_SCHEMAS["run_attributes"]
            ),
            "model_runs": create_local_df(
                spark, [run_row], TABLE_SCHEMAS["model_runs"]
            ),
        }
        _append_tables(
            registry_dir, {name: df.coalesce(1) for name, df in tables.items()}
        )

    def record_in_each(
        self,
        experiments: DataFrame,
        registry_dir: str,
        params: Mapping[str, object],
        metrics: DataFrame,
    ) -> None:
        """Like :meth:`record`, but append one run per ``experiment_id``/``experiment_name`` row.

        Each copy gets its own run id and references this run's model via the ``artifact_id`` param.
        """
        spark = metrics.sparkSession
        end_time = _now_millis()
        derived_run_id = md5(concat(lit(self.run_id), "experiment_id"))
        runs = experiments.withColumn("run_id", derived_run_id)
        param_values = {key: str(value) for key, value in params.items()} | {
            "artifact_id": self.run_id
        }
        metric_values = {
            key: math.nan if value is None else value
            for key, value in metrics.collect()
        }
        tables = {
            "run_metrics": runs.select(
                "run_id",
                _explode_entries(metric_values).alias("metric_key", "metric_value"),
                *_to_literal_columns(logged_at=end_time, step=0),
            ),
            "run_attributes": runs.select(
                "run_id",
                *_to_literal_columns(kind="param"),
                _explode_entries(param_values).alias("attr_key", "attr_value"),
            ),
            "model_runs": runs.select(
                *("run_id", "experiment_id", "experiment_name"),
                *_to_literal_columns(
                    run_name=self._run_name, user_name=spark.sparkContext.sparkUser()
                ),
                *_to_literal_columns(
                    run_status="FINISHED",
                    start_time=self._start_time,
                    end_time=end_time,
                ),
                *_to_literal_columns(lifecycle_stage="active"),
            ),
        }
        _append_tables(registry_dir, tables)

    def _experiment_id(self, spark: SparkSession, registry_dir: str) -> str:
        """Return the experiment's existing id, or derive one by hashing its name."""
        if files.exists(spark, table_path(registry_dir, "model_runs")):
            runs = load(spark, registry_dir, "model_runs")
            if existing_run := runs.where(
                col("experiment_name") == self._experiment_name
            ).first():
                return existing_run.experiment_id
        return str(zlib.crc32(self._experiment_name.encode()))


def _append_tables(registry_dir: str, tables: Mapping[str, DataFrame]) -> None:
    with _APPEND_LOCK:
        for name, df in tables.items():
            df.write.mode("append").parquet(table_path(registry_dir, name))


def _to_literal_columns(**values: object) -> list[Column]:
    return [lit(value).alias(name) for name, value in values.items()]


def _explode_entries(mapping: Mapping[str, object]) -> Column:
    return explode(
        create_map(*(lit(item) for entry in mapping.items() for item in entry))
    )


def _now_millis() -> int:
    return time.time_ns() // 1_000_000
