"""Connected components of links between rows, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it is linked with.

    In each round a row takes the smallest label among its neighbours and then the label of
    the row that label names, so a chain shrinks by at least half its length. Neighbours'
    labels are reduced to their minimum before the shuffle, so that a row with very many
    links costs one row per task. Each round's labels are checkpointed.
    """
    both = (
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    )
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
    labels = labels.select("id", F.least("id", "low").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("step")
        )
        jump = labels.select(F.col("id").alias("step"), F.col("component").alias("far"))
        moved = (
            lower.join(jump, "step", "left")
            .select("id", "was", F.least("step", F.coalesce("far", "step")).alias("component"))
            .checkpoint()
        )
        labels = moved.select("id", "component")
        if moved.where("was != component").isEmpty():
            return labels
