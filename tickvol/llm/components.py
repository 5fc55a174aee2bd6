"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickvol.llm.staging import Stage


def find_component_roots(links: DataFrame, stage: Stage) -> DataFrame:
    """Return ``node, root`` for every non-root node in the edge list ``a, b``.

    The root is the smallest node in the component. Large-star and small-star steps alternate until
    the graph is a star forest (Kiveris et al., 2014). Each step is a partial min aggregation and a
    join, so a high-degree node's neighbours are never collected and the edge count never grows.
    """
    oriented = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = oriented.where("node != root")
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("is_leaf").alias("leaf")
    )
    return degrees.where("leaf = 1 AND degree > 1").count() == 0
