"""Parquet tables: reading with declared schemas, writing, and merging by partition."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tickvol.errors import JobError
from tickvol.frames import create_local_df
from tickvol.functions.times import MINUTE, period_start, utc_day, utc_hour
from tickvol.schemas import TABLE_SCHEMAS
from tickvol.sources import files


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning into ``<name>=<value>`` directories, with files clustered by ``cluster``."""

    name: str
    value: Column
    cluster: Column

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Return the row count for each partition value in ``rows``."""
        return dict(rows.groupBy(self.value).count().collect())

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by cluster key and add the partition column for writing.

        Spark coalesces small shuffle partitions and splits large ones.
        """
        clustered_df = rows.withColumn("_cluster", self.cluster).hint(
            "rebalance", "_cluster"
        )
        return clustered_df.drop("_cluster").withColumn(self.name, self.value)


def by_day(ts: str) -> PartitionLayout:
    """Partition by UTC day, clustered in ten-minute intervals to parallelize each day's write."""
    return PartitionLayout("day", utc_day(ts), period_start(ts, 10 * MINUTE))


def by_hour(ts: str) -> PartitionLayout:
    """Partition by UTC hour, for tables whose latest partition is rewritten every micro-batch."""
    return PartitionLayout("hour", utc_hour(ts), period_start(ts, 10 * MINUTE))


def hash_partition_layout(key: str, num_buckets: int = 8) -> PartitionLayout:
    """Partition by a hash of ``key``, for tables whose key has no time component."""
    bucket = pmod(xxhash64(key), lit(num_buckets))
    return PartitionLayout("bucket", bucket.cast("string"), bucket)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``."""
    return _read(spark, path, TABLE_SCHEMAS[name])


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` with the declared schema of table ``name``."""
    return read_parquet_stream(spark, source_dir, TABLE_SCHEMAS[name], max_bytes)


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str | StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files oldest first, reading up to ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(source_dir, recursiveFileLookup=True)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table written by any job, renaming its tick or message id to ``row_id``."""
    error_hint = "files of an older layout can be converted with import-features"
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        raise JobError(
            f"cannot read {path} ({error.getCondition()}); {error_hint}"
        ) from error
    id_column = next(
        (name for name in ("row_id", "tick_id", "message_id") if name in columns), None
    )
    if id_column is None:
        raise JobError(f"{path} has no row id; {error_hint}")
    schema = TABLE_SCHEMAS["feature_rows"].replace("row_id", id_column)
    return _read(spark, path, schema).withColumnRenamed(id_column, "row_id")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), name)


def table_path(data_dir: str, name: str) -> str:
    """Return the table path used by :func:`load`."""
    return f"{data_dir}/{name}.parquet"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return _read(spark, path, schema)


def list_partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """List the values of a table's top-level partition column in ascending order."""
    return [
        directory.rpartition("=")[2]
        for directory in files.glob_paths(spark, f"{path}/{name}=*")
    ]


def read_partitions(
    spark: SparkSession, path: str, schema: str, name: str, values: Collection[str]
) -> DataFrame:
    """Read the given partitions. Unlike a filter, this avoids listing files in other partitions."""
    existing_values = list_partition_values(spark, path, name)
    partition_dirs = [
        f"{path}/{name}={value}" for value in existing_values if value in values
    ]
    return (
        _read(spark, path, schema, partition_dirs)
        if partition_dirs
        else create_local_df(spark, [], schema)
    )


def save(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in a job's output directory and read it back."""
    path = f"{output}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_by_day(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Like :func:`save`, but partition by the UTC day of ``ts``."""
    path = f"{output}/{name}"
    partitioned_df = by_day("ts").arrange(rows)
    _table_overwrite_writer(partitioned_df, "day").parquet(path)
    return (
        rows.sparkSession.read.schema(partitioned_df.schema).parquet(path).drop("day")
    )


def partition_overwrite_writer(
    rows: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_columns)


class BatchLog:
    """An append-only Parquet table, partitioned by batch id to make appends idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self) -> DataFrame:
        return read_or_empty(self._spark, self._path, self._schema)

    def read_others(self, batch_id: int | str) -> DataFrame:
        """Read all batches except ``batch_id``, which a prior attempt may have partly written."""
        other_batch_ids = set(
            list_partition_values(self._spark, self._path, "batch")
        ) - {str(batch_id)}
        return read_partitions(
            self._spark, self._path, self._schema, "batch", other_batch_ids
        )

    def holds(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self._spark, f"{self._path}/batch={batch_id}/_SUCCESS")

    def append(self, rows: DataFrame, batch_id: int | str) -> DataFrame:
        """Write the batch unless it is already committed, and return the stored rows."""
        batch_dir = f"{self._path}/batch={batch_id}"
        if not self.holds(batch_id):
            columns = StructType.fromDDL(self._schema).names
            rows.select(*columns).write.mode("overwrite").parquet(batch_dir)
        return _read(self._spark, batch_dir, self._schema)


class ProcessedIdLog:
    """A log of processed row ids for deduplicating streams that cannot use a watermark.

    Spark's built-in deduplication would keep every id in executor state indefinitely. This log uses
    a time-partitioned Parquet table instead, and each batch reads only the partitions it needs.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, layout: PartitionLayout
    ) -> None:
        self._spark = spark
        self._path = path
        self._id = id_column
        self._layout = layout

    def unseen(
        self, rows: DataFrame, partitions: Collection[str], batch_id: int | str
    ) -> DataFrame:
        """Drop rows whose ids another batch has logged. ``partitions`` must cover all ``rows``."""
        schema = f"{self._id} bigint, batch string"
        logged_ids = read_partitions(
            self._spark, self._path, schema, self._layout.name, partitions
        )
        return rows.join(
            logged_ids.where(col("batch") != str(batch_id)), self._id, "left_anti"
        )

    def add(self, rows: DataFrame, batch_id: int | str) -> None:
        """Log the row ids. A retried batch overwrites its previous entries."""
        partition_column = self._layout.name
        ids = self._layout.arrange(rows).select(
            self._id, partition_column, lit(batch_id).alias("batch")
        )
        partition_overwrite_writer(ids, partition_column, "batch").parquet(self._path)


class MergeTable:
    """A plain partitioned Parquet table that supports crash-safe partition rewrites.

    Spark replaces partitions one at a time, so an interrupted write could lose rows. New data is
    therefore staged next to the table first. Until the commit completes, readers use the staged
    partitions, and the next writer finishes the commit. Only one commit can be pending at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: PartitionLayout
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._columns = StructType.fromDDL(schema).names
        self._schema = schema
        self._layout = layout
        self._staged = f"{self._path}.merge/rows"
        self._pending = f"{self._path}.merge/pending.json"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        pending_partitions = self._being_replaced()
        if partitions is None and not pending_partitions:
            return read_or_empty(self._spark, self._path, self._schema)
        requested = set(self.partitions() if partitions is None else partitions)
        df = self._read_from(self._path, requested - pending_partitions)
        return (
            df.union(self._read_from(self._staged, requested))
            if pending_partitions
            else df
        )

    def partitions(self) -> list[str]:
        """List the table's partition values in ascending order."""
        existing_partitions = list_partition_values(
            self._spark, self._path, self._layout.name
        )
        return sorted(self._being_replaced().union(existing_partitions))

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions in ``source_df`` with ``merge_fn(target_df, source_df)``."""
        if partitions := self._layout.partitions_of(source_df):
            self.rewrite(partitions, lambda target_df: merge_fn(target_df, source_df))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        self.merge(
            rows,
            lambda old, new: old.join(new, list(keys), "left_anti").unionByName(new),
        )

    def rewrite(
        self,
        partitions: Collection[str],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform_fn`` to their existing rows."""
        self._finish_replacement()
        df = self._layout.arrange(
            transform_fn(self.read(partitions)).select(*self._columns)
        )
        existing_partitions = [
            value for value in self.partitions() if value in partitions
        ]
        if not existing_partitions:
            partition_overwrite_writer(df, self._layout.name).parquet(self._path)
            return
        _table_overwrite_writer(df, self._layout.name).parquet(self._staged)
        files.write_json(self._spark, self._pending, existing_partitions)
        self._finish_replacement()

    def overwrite(
        self,
        partitions: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame],
        new_df: DataFrame,
    ) -> None:
        """Overwrite ``partitions`` with the existing rows ``filter_fn`` retains, plus ``new_df``.

        Staging is skipped, so each row is written once, and only new rows are shuffled. An
        interrupted write can lose these partitions, so the caller must be able to rebuild them.
        """
        self._finish_replacement()
        partition_column = self._layout.name

        def list_partition_files(value: str) -> list[str]:
            return files.glob_paths(
                self._spark, f"{self._path}/{partition_column}={value}/*.parquet"
            )

        files_before_write = {
            value: list_partition_files(value) for value in partitions
        }
        retained_df = filter_fn(self.read(partitions)).select(
            *self._columns, self._layout.value.alias(partition_column)
        )
        df = retained_df.unionByName(
            self._layout.arrange(new_df.select(*self._columns))
        )
        partition_overwrite_writer(df, partition_column).parquet(self._path)
        # Dynamic overwrite skips partitions with no output rows, so truncate those explicitly.
        for value, old_files in files_before_write.items():
            if old_files and list_partition_files(value) == old_files:
                save(
                    create_local_df(self._spark, [], self._schema),
                    self._path,
                    f"{partition_column}={value}",
                )

    def _read_from(self, path: str, partitions: Collection[str]) -> DataFrame:
        return read_partitions(
            self._spark, path, self._schema, self._layout.name, partitions
        )

    def _being_replaced(self) -> set[str]:
        if not (pending_partitions := files.read_json(self._spark, self._pending)):
            return set()
        return {
            *pending_partitions,
            *list_partition_values(self._spark, self._staged, self._layout.name),
        }

    def _finish_replacement(self) -> None:
        pending_partitions = files.read_json(self._spark, self._pending)
        if not pending_partitions:
            return
        partition_column = self._layout.name
        staged_df = _read(
            self._spark, self._staged, f"{self._schema}, {partition_column} string"
        )
        partition_overwrite_writer(staged_df, partition_column).parquet(self._path)
        for empty_partition in set(pending_partitions) - set(
            list_partition_values(self._spark, self._staged, partition_column)
        ):
            save(
                staged_df.drop(partition_column).limit(0),
                self._path,
                f"{partition_column}={empty_partition}",
            )
        files.write_json(self._spark, self._pending, [])


def _table_overwrite_writer(rows: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer that overwrites all partitions, regardless of the session's default mode."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_column)


def _read(
    spark: SparkSession, path: str, schema: str, partition_dirs: Sequence[str] = ()
) -> DataFrame:
    """Read a table's declared columns, optionally restricted to ``partition_dirs``."""
    struct_type = StructType.fromDDL(schema)
    reader = spark.read.schema(struct_type)
    df = (
        reader.option("basePath", path).parquet(*partition_dirs)
        if partition_dirs
        else reader.parquet(path)
    )
    return df.selectExpr(*struct_type.names)
