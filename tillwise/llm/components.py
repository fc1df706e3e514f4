"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the smallest node in its component, omitting leaders.

    ``edges`` has two columns of the same orderable type. Each iteration takes a node's smallest
    neighbour as its parent, shortcuts parent edges to grandparents, and rewires all other edges to
    the parents of their endpoints (Liu and Tarjan, 2019). Long chains therefore converge in few
    iterations, and the edge count never grows.
    """
    current = _deduplicate_edges(
        edges.toDF("one", "other").withColumn("moved", lit(True))
    )
    while not current.filter("moved").isEmpty():
        parents = materialize(current.groupBy("high").agg(F.min("low").alias("hook")))
        joined = join_lookup(
            current, parents.toDF("high", "high_hook"), ["high"], row_key="low"
        )
        joined = join_lookup(
            joined, parents.toDF("low", "low_hook"), ["low"], row_key="high"
        )
        is_parent_edge = col("low") == col("high_hook")
        rewired = joined.select(
            when(is_parent_edge, col("high")).otherwise(col("high_hook")).alias("one"),
            coalesce("low_hook", "low").alias("other"),
            (~is_parent_edge | col("low_hook").isNotNull()).alias("moved"),
        )
        current, previous = _deduplicate_edges(rewired), current
        release_materialized(previous, parents)
    return current.select(col("high").alias("node"), col("low").alias("leader"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    non_loop_edges = edges.filter(col("one") != col("other"))
    return materialize(
        non_loop_edges.groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )
