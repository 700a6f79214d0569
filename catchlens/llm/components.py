"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlens.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``), as ``id`` and ``component``.

    Every component with a smaller neighbour joins its smallest one, so their
    number at least halves each time, however long the chains are. The loop
    ends when no edge joins two components.
    """
    edges = stored(edges.distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while True:
        ends = edges
        for side in ("a", "b"):
            ends = ends.join(labels.select(F.col("id").alias(side), F.col("component").alias(f"{side}_now")), side)
        apart = ends.where("a_now <> b_now")
        into = stored(
            apart.groupBy(F.greatest("a_now", "b_now").alias("component")).agg(F.min(F.least("a_now", "b_now")).alias("into")),
            "merges",
        )
        if into.isEmpty():
            return labels
        # Follow two steps at once: what a component joins may itself join another.
        further = into.select(F.col("component").alias("into"), F.col("into").alias("further"))
        into = into.join(further, "into", "left").select("component", F.coalesce("further", "into").alias("into"))
        labels = stored(
            labels.join(into, "component", "left").select("id", F.coalesce("into", "component").alias("component")), "labels"
        )
