"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import saved


def components(links: DataFrame, most_steps: int | None = None) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to: node and label.

    In each round a node takes the smallest label among its neighbours and
    itself, and then the label that the node of that name has. Labels thus
    travel in growing steps, and the rounds end when none changes. With
    ``most_steps`` they may end sooner: nodes of one label are connected then,
    but connected nodes may have different labels.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    for step in count(1):
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("node").alias("at"), F.col("label").alias("further"))
        stepped = saved(stepped.join(further, F.col("label") == F.col("at")).select(
            "node", "was", F.least("label", "further").alias("label")))
        labels = stepped.select("node", "label")
        if step == most_steps or stepped.where("was != label").isEmpty():
            return labels
