"""Connected components of a link table, as joins on a table that shrinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links(a, b)``.

    Each round points every id at its smallest neighbour, or further on to that
    one's, and merges the two, until no link is left between different groups. Nothing is collected: a
    hub's links are reduced by a partial aggregate before they meet.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
        parents = stored(nearest.select("id", F.least("id", "to").alias("to")))
        for _ in range(2):  # follow the pointers twice two steps, so that long chains fold up fast
            parents = parents.join(parents.select(F.col("id").alias("to"), F.col("to").alias("next")), "to").select("id", F.col("next").alias("to"))
        parents = stored(parents)
        if labels is None:
            labels = parents.select("id", F.col("to").alias("component"))
        else:
            moved = labels.join(parents.withColumnRenamed("id", "component"), "component", "left")
            labels = stored(moved.select("id", F.coalesce("to", "component").alias("component")))
        merged = (
            links.join(parents.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
            .join(parents.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a != to_b")
        )
        links = stored(merged.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
