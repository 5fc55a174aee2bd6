"""Import legacy feature files with inconsistent schemas and timestamp columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tickvol.errors import JobError
from tickvol.functions.numeric import finite_or_null
from tickvol.functions.times import parse_iso
from tickvol.schemas import FEATURE_NUMERIC_COLUMNS
from tickvol.session import session_setting
from tickvol.sources import files
from tickvol.sources.tables import save_by_day

TIME_COLUMNS = ("ts", "timestamp")


def import_feature_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Import the Parquet files under ``paths`` into a ``features`` table with the declared schema.

    Times may be epoch nanoseconds, ISO-8601 strings or timestamps, and are truncated to
    microseconds. Missing columns and NaN or infinite values become null. If the ``row_id`` column
    is missing, it is derived from the file path and row index.
    """
    file_groups = _group_files_by_schema(spark, paths)
    table_path = files.qualify_path(spark, f"{output_dir}/features")
    if not file_groups:
        raise JobError(f"no Parquet files under {', '.join(paths)}")
    if any(
        path.startswith(f"{table_path}/") for group in file_groups for path in group
    ):
        raise JobError(f"the new table would replace its own input in {table_path}")
    # Spark has no nanosecond timestamp type and rejects such files without this setting.
    with session_setting(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
        conformed_dfs = [
            _conform_to_schema(spark.read.parquet(*group)) for group in file_groups
        ]
        return save_by_day(
            reduce(DataFrame.unionByName, conformed_dfs), output_dir, "features"
        )


def _group_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Group file paths by schema, reading the Parquet footers on the executors."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), pathGlobFilter="*.parquet", recursiveFileLookup=True
    )

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = [_layout(path) for path in batch["path"].to_pylist()]
            yield batch.append_column("layout", pa.array(schemas, pa.string()))

    schemas_df = files_df.select("path").mapInArrow(
        read_schemas, "path string, layout string"
    )
    return [
        group
        for _, group in schemas_df.groupBy("layout").agg(collect_set("path")).collect()
    ]


def _layout(uri: str) -> str:
    file_system, path = files.task_file_system(uri)
    columns = parquet.read_metadata(path, filesystem=file_system).schema
    return ", ".join(f"{c.path} {c.physical_type} {c.logical_type}" for c in columns)


def _conform_to_schema(df: DataFrame) -> DataFrame:
    def cast_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in df.columns else lit(None)).try_cast(data_type)

    base_row_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
    surrogate_id = base_row_id + col("_metadata.row_index")
    return df.select(
        (
            cast_or_null("row_id", "bigint") if "row_id" in df.columns else surrogate_id
        ).alias("row_id"),
        _time(df).alias("ts"),
        cast_or_null("product_id", "string").alias("product_id"),
        *(
            finite_or_null(cast_or_null(name, "double")).alias(name)
            for name in FEATURE_NUMERIC_COLUMNS
        ),
    )


def _time(df: DataFrame) -> Column:
    dtypes = dict(df.dtypes)
    time_col = next((name for name in TIME_COLUMNS if name in dtypes), None)
    match dtypes.get(time_col):
        case "bigint":
            return expr(
                f"timestamp_micros((`{time_col}` - pmod(`{time_col}`, 1000)) DIV 1000)"
            )
        case "string" | "timestamp_ntz":
            return parse_iso(col(time_col).cast("string"))
        case "timestamp":
            return col(time_col)
    raise JobError(f"{df.inputFiles()[0]} has no usable column among {TIME_COLUMNS}")
