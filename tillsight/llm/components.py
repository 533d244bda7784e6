"""Connected components of a graph given as an edge list."""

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

from tillsight.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node of the (``node``, ``other``) edges to the smallest node in its component.

    Returns ``node`` and ``root``; roots themselves are omitted. Each iteration makes a node's
    smallest neighbour its parent, shortcuts to its grandparent, and moves its other edges to the
    parents (Liu and Tarjan, 2019). Paths halve and the edge count never grows. Every iteration is
    materialized, so both sides of its joins are scans and Spark can split skewed root keys.
    """
    current_edges = _canonicalize_edges(edges)
    while not _is_star_forest(current_edges):
        parents = materialize(
            current_edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        is_parent_edge = col("other") == col("parent")
        current_edges = _canonicalize_edges(
            current_edges.join(parents, "node")
            .join(parents.toDF("other", "grandparent"), "other", "left")
            .select(
                when(is_parent_edge, col("node"))
                .otherwise(col("parent"))
                .alias("node"),
                coalesce("grandparent", "other").alias("other"),
            )
        )
    return current_edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``node > other``, and deduplicate them."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return materialize(edges.where("node <> other").select(*endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        edges.select(posexplode(array("other", "node")).alias("is_larger", "end"))
        .groupBy("end")
        .agg(F.max("is_larger").alias("is_larger"), count("*").alias("links"))
        .where("is_larger = 1 AND links > 1")
        .count()
    ) == 0
