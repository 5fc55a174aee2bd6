"""Read and write the run registry as small files, for tools that expect one directory per run.

::

    <experiment_id>/meta.yaml
    <experiment_id>/<run_id>/meta.yaml
    <experiment_id>/<run_id>/{params,tags,metrics}/<key>

Spark's writers cannot control file names, and its readers skip empty files and list everything in
one process. Tasks therefore list, read and write files directly, partitioned by experiment and run.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import lru_cache, partial
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    left,
    length,
    lit,
    max_by,
    nanvl,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    to_json,
    try_url_decode,
    url_encode,
    when,
)

from tickvol.errors import JobError
from tickvol.frames import create_local_df
from tickvol.operators.runs import Registry, get_latest_metric_entries
from tickvol.session import get_shuffle_partitions
from tickvol.sources import files

ENTRY_KINDS = ("param", "tag", "metric")
META_FILE = "meta.yaml"
# File name for the empty key. Percent-encoding never produces a lone "%", so it cannot collide.
EMPTY_NAME_PLACEHOLDER = "%"
# Backoff in seconds before each write attempt, so a transient error does not fail a run's export.
WRITE_RETRY_DELAYS = (0, 0.2, 1)


def plan_store_files(registry: Registry) -> DataFrame:
    """Return the ``path`` and ``content`` of every file for the active runs and their experiments.

    ``kind`` is one of ``ENTRY_KINDS`` or ``meta``; ``run_id`` is null for experiment metadata.
    """
    runs_df = registry.active_runs
    metric_lines = format_string("%s\n%d\n%d\n", "metric_value", "logged_at", "step")
    entries_df = (
        registry.attributes.where("kind IN ('param', 'tag')")
        .select("run_id", "kind", "attr_key", coalesce("attr_value", lit("")))
        .union(
            get_latest_metric_entries(registry.metrics).select(
                "run_id", lit("metric"), "metric_key", metric_lines
            )
        )
        .toDF("run_id", "kind", "key", "content")
        .join(runs_df.select("run_id", "experiment_id"), "run_id")
    )
    experiments_df = (
        runs_df.groupBy("experiment_id")
        .agg(max_by("experiment_name", struct("start_time", "run_id")).alias("name"))
        .withColumn("run_id", lit(None).cast("string"))
    )

    def to_manifest(
        df: DataFrame, kind: Column, content: Column, *path_parts: Column
    ) -> DataFrame:
        manifest_df = df.select(
            "run_id", "experiment_id", kind, concat_ws("/", *path_parts), content
        )
        return manifest_df.toDF("run_id", "experiment_id", "kind", "path", "content")

    meta_kind = lit("meta")
    meta_file = lit(META_FILE)
    kind = col("kind")
    entry_file = concat(kind, lit("s/"), _encode_file_name("key"))
    experiment_yaml = _to_yaml("experiment_id", "name")
    return (
        to_manifest(entries_df, kind, col("content"), run_path(), entry_file)
        .union(
            to_manifest(
                runs_df, meta_kind, _to_yaml(*runs_df.columns), run_path(), meta_file
            )
        )
        .union(
            to_manifest(
                experiments_df,
                meta_kind,
                experiment_yaml,
                _encode_file_name("experiment_id"),
                meta_file,
            )
        )
    )


def run_path() -> Column:
    """Return a run's directory path relative to the store root."""
    return concat_ws(
        "/", _encode_file_name("experiment_id"), _encode_file_name("run_id")
    )


def write_files(manifest_df: DataFrame, store_dir: str) -> DataFrame:
    """Lazily write the files from :func:`plan_store_files`, returning each one's ``error`` or null.

    File contents depend only on the tables, so task retries and repeated exports are idempotent.
    """
    files.make_dirs(manifest_df.sparkSession, store_dir)
    root = files.qualify_path(manifest_df.sparkSession, store_dir)
    return manifest_df.repartition(
        get_shuffle_partitions(manifest_df.sparkSession), "path"
    ).mapInArrow(
        partial(_write_batches, root),
        "run_id string, experiment_id string, kind string, path string, error string",
    )


def read_entries(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read one typed row per param, tag and metric file; ``is_malformed`` flags invalid metrics."""
    if not files.exists(spark, store_dir):
        raise JobError(f"there is no run store at {store_dir}")
    root = files.qualify_path(spark, store_dir)
    num_partitions = get_shuffle_partitions(spark)
    dirs_df = create_local_df(spark, [("",)], "path string")
    for _ in ("experiments", "runs"):
        dirs_df = dirs_df.mapInArrow(partial(_list_subdirs, root), "path string")
        dirs_df = dirs_df.repartition(num_partitions, "path")
    files_df = dirs_df.mapInArrow(
        partial(_read_runs, root), "path string, content string"
    )

    path_parts = split("path", "/")
    lines = split(btrim("content", lit(" \r\n")), r"\s*\n\s*")
    is_metric = path_parts[3] == "metrics"
    value, logged_at, step = (
        when(is_metric, get(lines, index).try_cast(data_type))
        for index, data_type in enumerate(("double", "bigint", "int"))
    )
    is_complete = (array_size(lines) == 3) & value.isNotNull() & logged_at.isNotNull()
    return files_df.select(
        _decode_file_name(path_parts[2]).alias("run_id"),
        left(path_parts[3], length(path_parts[3]) - 1).alias("kind"),
        _decode_file_name(path_parts[4]).alias("entry_key"),
        _decode_file_name(path_parts[1]).alias("experiment_id"),
        when(~is_metric, col("content")).alias("text_value"),
        nanvl(value, lit(None)).alias("metric_value"),
        logged_at.alias("logged_at"),
        step.alias("step"),
        (is_metric & ~(is_complete & step.isNotNull())).alias("is_malformed"),
    )


def _encode_file_name(col_name: str) -> Column:
    """Percent-encode a string column as a portable file name, including any leading dot."""
    encoded = replace(url_encode(col_name), lit("+"), lit("%20"))
    encoded = regexp_replace(replace(encoded, lit("*"), lit("%2A")), r"^\.", "%2E")
    return when(col(col_name) == "", EMPTY_NAME_PLACEHOLDER).otherwise(encoded)


def _decode_file_name(name: Column) -> Column:
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name == EMPTY_NAME_PLACEHOLDER, "").otherwise(coalesce(decoded, name))


def _to_yaml(*columns: str) -> Column:
    """Serialise columns as a YAML mapping. Values are JSON scalars, which are valid YAML."""
    lines = []
    for name in columns:
        json_array = to_json(array(name))
        scalar = substring(json_array, 2, length(json_array) - 2)
        lines += [lit(f"{name}: "), scalar, lit("\n")]
    return concat(*lines)


def _write_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_dir = files.resolve_task_dir(root)
    ensure_dir = lru_cache(maxsize=100_000)(file_system.create_dir)

    def write_with_retry(path: str, content: str) -> str | None:
        for delay in WRITE_RETRY_DELAYS:
            time.sleep(delay)
            try:
                ensure_dir(f"{base_dir}/{dirname(path)}")
                with file_system.open_output_stream(
                    f"{base_dir}/{path}", compression=None
                ) as stream:
                    stream.write(content.encode())
                return None
            except OSError as error:
                last_error = str(error)
        return last_error

    for batch in batches:
        errors = list(
            map(
                write_with_retry,
                batch["path"].to_pylist(),
                batch["content"].to_pylist(),
            )
        )
        yield batch.drop_columns("content").append_column(
            "error", pa.array(errors, pa.string())
        )


def _list_subdirs(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_dir = files.resolve_task_dir(root)
    for batch in batches:
        for parent in batch["path"].to_pylist():
            children = file_system.get_file_info(fs.FileSelector(base_dir + parent))
            paths = [
                f"{parent}/{child.base_name}" for child in children if not child.is_file
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})


def _read_runs(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_dir = files.resolve_task_dir(root)
    schema = pa.schema({"path": pa.string(), "content": pa.string()})

    def read_dir(directory: str) -> Iterator[dict]:
        for entry in file_system.get_file_info(
            fs.FileSelector(base_dir + directory, True)
        ):
            if entry.is_file:
                with file_system.open_input_stream(
                    entry.path, compression=None
                ) as stream:
                    content = stream.read().decode(errors="replace")
                yield {"path": f"{directory}/{entry.base_name}", "content": content}

    for batch in batches:
        entry_dirs = (
            f"{run}/{kind}s"
            for run in batch["path"].to_pylist()
            for kind in ENTRY_KINDS
        )
        yield pa.RecordBatch.from_pylist(
            [row for d in entry_dirs for row in read_dir(d)], schema
        )
