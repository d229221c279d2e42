"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.sources.tables import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex of the edges (a, b), as vertex and component.

    In each round every vertex joins the neighbour, or itself, that comes first
    in an order drawn anew, and joined vertices become one. The number of
    vertices falls by a constant factor a round whatever the shape of the
    graph, so long chains take few rounds. The component is named after one of
    its vertices. Rows with a NULL end are ignored.
    """
    edges = checkpointed(edges.select("a", "b").dropna())
    labels = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    edges = edges.where("a <> b")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        place = lambda v: F.struct(F.xxhash64(F.lit(turn), v).alias("place"), v.alias("vertex"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = checkpointed(
            both.groupBy("a").agg(F.min(place(F.col("b"))).alias("first"))
            .select(F.col("a").alias("vertex"), F.least("first", place(F.col("a")))["vertex"].alias("joined"))
        )
        labels = checkpointed(
            labels.join(joins.withColumnRenamed("vertex", "component"), "component", "left")
            .select("vertex", F.coalesce("joined", "component").alias("component"))
        )
        edges = checkpointed(
            edges.join(joins.select(F.col("vertex").alias("a"), F.col("joined").alias("x")), "a")
            .join(joins.select(F.col("vertex").alias("b"), F.col("joined").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    return labels
