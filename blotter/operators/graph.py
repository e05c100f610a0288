"""Connected components of an undirected graph held as DataFrames.

Every node starts with its own id as label. Each round it takes the smallest
label among its own and its neighbours', then the label which that node itself
now has, so labels travel over ever longer stretches and a chain of n nodes
needs about log n rounds. The loop ends when no label changes. Each round's
labels are written to the shared checkpoint folder, which keeps the plan short
and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import job_folder


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``
    (either direction; self-loops and repeats are harmless). Returns
    ``(node, group_id)`` for every node.
    """
    spark = nodes.sparkSession
    folder = job_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stored(both.where(F.col("src") != F.col("dst")).distinct(), "edges")
    linked = both.select(F.col("src").alias("node")).distinct()
    labels = stored(linked.select("node", F.col("node").alias("group_id"), F.lit(True).alias("changed")), "labels-0")
    rounds = 0
    while not labels.where("changed").isEmpty():
        rounds += 1
        offers = both.join(labels, both.dst == labels.node).groupBy("src").agg(F.min("group_id").alias("offer"))
        lower = labels.join(offers, labels.node == offers.src).select(
            "node", F.col("group_id").alias("before"), F.least("group_id", "offer").alias("label")
        )
        target = labels.select(F.col("node").alias("label"), F.col("group_id").alias("further"))
        labels = stored(
            lower.join(target, "label").select(
                "node", F.least("label", "further").alias("group_id"), (F.least("label", "further") < F.col("before")).alias("changed")
            ),
            f"labels-{rounds}",
        )
    found = labels.select("node", "group_id")
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("group_id", "node").alias("group_id")
    )
