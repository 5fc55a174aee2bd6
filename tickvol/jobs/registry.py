"""Run registry jobs: the evaluation report and migration to and from a file store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickvol.frames import materialize
from tickvol.jobs.reports import write_json_table, write_report
from tickvol.operators.runs import Registry, evaluation_report
from tickvol.sources import run_folders
from tickvol.sources.tables import save

log = logging.getLogger(__name__)

SELECTION_METRIC = "test_pr_auc"


def write_evaluation_report(registry: Registry, output_dir: str) -> DataFrame:
    """Write the baseline vs. model ``evaluation`` and each experiment's ``recommendations``."""
    report = save(evaluation_report(registry), output_dir, "evaluation")
    selection = report.where(col("metric_key") == SELECTION_METRIC)
    write_json_table(
        selection.withColumnRenamed("winner", "recommended"),
        output_dir,
        "recommendations",
    )
    return report


def export_runs(registry: Registry, store_dir: str) -> DataFrame:
    """Export the active runs to a file store and return file counts per run.

    Runs with a failed file write are logged and excluded from the result.
    """
    results = materialize(
        run_folders.write_files(run_folders.plan_store_files(registry), store_dir)
    )
    failures = results.where("error IS NOT NULL").groupBy("run_id").agg(F.min("error"))
    for run_id, error in failures.toLocalIterator():
        log.error("Run %s could not be exported: %s", run_id, error)
    return (
        results.where("run_id IS NOT NULL")
        .groupBy("run_id", "experiment_id", run_folders.run_path().alias("run_path"))
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"n_{kind}s")
                for kind in run_folders.ENTRY_KINDS
            ),
            count("error").alias("n_errors"),
        )
        .where("n_errors = 0")
        .drop("n_errors")
    )


def import_runs(spark: SparkSession, store_dir: str, output_dir: str) -> DataFrame:
    """Import a file store into the long-format ``params``, ``tags`` and ``metrics`` tables."""
    parsed = materialize(run_folders.read_entries(spark, store_dir))
    write_report(
        spark,
        output_dir,
        "import",
        {"n_malformed": parsed.where("is_malformed").count()},
    )
    entries = parsed.where("NOT is_malformed").drop("is_malformed")
    for kind in run_folders.ENTRY_KINDS:
        unused_cols = (
            ["text_value"]
            if kind == "metric"
            else ["metric_value", "logged_at", "step"]
        )
        save(
            entries.where(col("kind") == kind).drop("kind", *unused_cols),
            output_dir,
            f"{kind}s",
        )
    return entries
