"""Connected components of a link graph, by merging whole components at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, links: DataFrame, group_col: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``group_col, node``; ``links`` has ``group_col, src, dst``
    (undirected). Components never cross groups. Each round every component
    joins the smallest one it is linked to, and what that one joins itself, so
    the number of rounds grows with the logarithm of the longest chain. Links
    within a component are dropped as soon as it is one. All tables are cut
    from their lineage in the checkpoint folder each round.
    """
    links = links.select(group_col, "src", "dst").where("src <> dst").distinct().checkpoint(eager=True)
    labels = nodes.select(group_col, "node", F.col("node").alias("label"))
    while not links.isEmpty():
        pairs = links.select(group_col, F.greatest("src", "dst").alias("label"), F.least("src", "dst").alias("into"))
        joins = pairs.groupBy(group_col, "label").agg(F.min("into").alias("into"))
        further = joins.select(group_col, F.col("label").alias("into"), F.col("into").alias("further"))
        joins = joins.join(further, [group_col, "into"], "left")
        joins = joins.select(group_col, "label", F.coalesce("further", "into").alias("into")).checkpoint(eager=True)
        labels = _renamed(labels, joins, group_col, "label").checkpoint(eager=True)
        links = _renamed(_renamed(links, joins, group_col, "src"), joins, group_col, "dst")
        links = links.where("src <> dst").distinct().checkpoint(eager=True)
    return labels


def _renamed(rows: DataFrame, joins: DataFrame, group_col: str, column: str) -> DataFrame:
    joins = joins.withColumnRenamed("label", column)
    return rows.join(joins, [group_col, column], "left").withColumn(column, F.coalesce("into", column)).drop("into")
