"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.tables import stored


def _neighbours_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: each node's neighbours are linked to the least of them (or to the node itself).

    edges hold (a, b) with a > b. The large step moves the neighbours above a node, the small step
    those below it. The least neighbour is found by a partial aggregate, so a node with very many
    links is no single task's work.
    """
    if larger_only:
        links = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    else:
        links = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    joined = links.join(least, "u")
    if larger_only:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (a, b); a component is named by its least node.

    Large and small star steps alternate until every node hangs on the least node of its component.
    Each round is written to the shared work folder. Loops and repeated or reversed edges do no harm;
    rows with a null end are left out. Nodes can be of any type that has an order.
    """
    now = stored(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = now.agg(mark).first()[0]
    while before[0]:
        now = stored(_neighbours_to_least(_neighbours_to_least(now, True), False), "components")
        after = now.agg(mark).first()[0]
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
