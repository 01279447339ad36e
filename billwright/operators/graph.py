"""Connected components over DataFrames, and the consolidation groups built on them.

Two orders are in one consolidation group when a chain of shared movements
connects them. A movement shared by many orders contributes one link from each
of its orders to its smallest order id, never all pairs.

Components are found by passing the smallest label along links. In each round a
node takes the smallest label of its neighbours, hands that label on to the
node its own label names, and then jumps to the label of its label. A long
chain therefore shrinks by a constant factor per round instead of by one step.
The label table is checkpointed each round, so a lost executor costs one round;
only a count of changed labels reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Links count in both directions; links with a NULL end are ignored, and a
    node linked only to itself is its own component.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("end")).select("end.a", "end.b").distinct().checkpoint()
    labels = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node").checkpoint()
    while True:
        heard = ends.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("heard"))
        offers = labels.join(heard, labels.node == heard.a).select(
            F.explode(F.array(F.struct("node", F.least("label", "heard").alias("offer")),
                              F.struct(F.col("label").alias("node"), F.least("label", "heard").alias("offer"))))
            .alias("o")).select("o.node", "o.offer").groupBy("node").agg(F.min("offer").alias("offer"))
        hop = offers.select(F.col("node").alias("offer"), F.col("offer").alias("hop"))
        following = (
            offers.join(hop, "offer", "left").join(labels, "node")
            .select("node", F.least("offer", "hop").alias("label"), F.col("label").alias("before")).checkpoint()
        )
        settled = following.where("label <> before").isEmpty()
        labels = following.select("node", "label")
        if settled:
            return labels.withColumnRenamed("label", "component")


def order_movement_edges(links: DataFrame) -> DataFrame:
    """Distinct (order_id, movement_id) pairs of current links with both ends present."""
    return (
        links.where(F.col("order_id").isNotNull() & F.col("movement_id").isNotNull())
        .select("order_id", "movement_id")
        .distinct()
    )


def consolidation_groups(links: DataFrame) -> DataFrame:
    """One row per linked order: its group id and the group's distinct orders and movements."""
    edges = order_movement_edges(links).checkpoint()
    first = edges.groupBy("movement_id").agg(F.min("order_id").alias("b"))
    labels = connected_components(edges.join(first, "movement_id").select(F.col("order_id").alias("a"), "b")).select(
        F.col("node").alias("order_id"), F.col("component").alias("group_id")
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("orders"))
    movements = (
        first.join(labels, first.b == labels.order_id).groupBy("group_id").agg(F.count(F.lit(1)).alias("movements"))
    )
    return labels.join(sizes, "group_id").join(movements, "group_id").select(
        "order_id", "group_id", "orders", "movements"
    )
