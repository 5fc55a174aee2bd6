"""Stage intermediate tables in shared storage to truncate lineage and free shuffle space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickvol.session import new_workspace_path, session_setting

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _SessionTempDir:
    """A new folder under ``spark.checkpoint.dir`` that lasts no longer than the application."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.path = new_workspace_path(spark, name)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def create_session_dir(spark: SparkSession, name: str) -> str:
    """Create a shared directory that is deleted on application exit, and return its path."""
    return _SessionTempDir(spark, name).path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are deleted on application exit."""
    return _write_and_reload(df, f"{create_session_dir(df.sparkSession, name)}/rows")


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    temp_dir = _SessionTempDir(spark, name)
    table_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{temp_dir.path}/{next(table_ids)}")
    finally:
        temp_dir.discard()


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes."""
    return session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
