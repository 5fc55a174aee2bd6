"""Helpers for writing small JSON reports to a job's output directory."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tickvol.functions.times import ISO_OPTIONS
from tickvol.sources import files

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, output_dir: str, name: str, content: dict | list
) -> None:
    """Write ``content`` to ``<name>.json`` and log it."""
    files.write_json(spark, f"{output_dir}/{name}.json", content)
    log.info("%s: %s", name, content)


def collect_records(summary: DataFrame) -> list[dict]:
    """Collect a fixed-size summary, such as one row per split, as JSON-serializable dicts."""
    lines = summary.select(
        to_json(struct("*"), {**ISO_OPTIONS, "ignoreNullFields": "false"})
    )
    return [json.loads(line) for (line,) in lines.collect()]


def write_json_table(df: DataFrame, output_dir: str, name: str) -> None:
    """Write ``df`` as JSON Lines, overwriting ``<output_dir>/<name>``."""
    writer = df.write.mode("overwrite").options(**ISO_OPTIONS, ignoreNullFields=False)
    writer.json(f"{output_dir}/{name}")
