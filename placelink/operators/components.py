"""Connected components by alternating large-star and small-star steps.

Both steps replace links by links to smaller nodes and keep what is
connected, until every node links straight to the smallest node of its
component. The number of rounds grows with the logarithm of a component's
size, also for long chains, and each round is two joins and two
aggregations. The links are checkpointed every round, so each round's plan is
short and a lost executor recomputes from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.session import work_root


def connected_components(edges: DataFrame, a: str, b: str, node: str = "node",
                         component: str = "component") -> DataFrame:
    """Each node of ``edges`` with the smallest node of its component.

    Columns ``a`` and ``b`` hold the linked nodes and have one comparable
    type. Links with a null end or from a node to itself are ignored, so a
    node that has no other link is not in the result.
    """
    work_root(edges.sparkSession)
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = _state(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("high").alias(node), F.col("low").alias(component)).unionByName(
                links.select(F.col("low").alias(node), F.col("low").alias(component)).distinct())


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over them that changes with any link."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    least = links.select(F.col("high").alias("at"), F.col("low").alias("least")).unionByName(
        links.select(F.col("low").alias("at"), F.col("low").alias("least"))).groupBy("at").agg(
        F.min("least").alias("least"))
    return links.join(least, F.col("low") == F.col("at")).select("high", F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
    moved = links.join(least, F.col("high") == F.col("at")).where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select(F.col("at").alias("high"), F.col("least").alias("low"))).distinct()
