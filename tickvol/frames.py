"""DataFrame helpers for caching, checkpointing, broadcasting and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvol.session import get_shared_dir

BROADCAST_ROWS = 100_000


def with_sql(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_pushdown_barrier(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent the optimizer from inlining it in downstream filters."""
    return rows.withColumn(name, explode(array(expr)))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple actions and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a fixed-size summary into a local DataFrame to avoid recomputation."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows, so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a narrow lookup table of up to ``BROADCAST_ROWS`` rows; else return it as is."""
    head = lookup_df.limit(BROADCAST_ROWS + 1).toArrow()
    if len(head) > BROADCAST_ROWS:
        return lookup_df
    return broadcast(lookup_df.sparkSession.createDataFrame(head, lookup_df.schema))


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for CPU-heavy work; don't shuffle large scans."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )
