"""Grouping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    ``row_number() <= k`` lets Spark plan a window group limit: each map task
    keeps only its own top ``k`` per group before the shuffle, so a hot group
    ships at most ``k`` rows per task instead of all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def collect_top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, value: Column) -> DataFrame:
    """Per group, an array of ``value`` for its first ``k`` rows, in ``order``."""
    top = top_k_per_group(df, keys, order, k)
    return top.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_rank").alias("r"), value.alias("v")))),
            lambda e: e["v"],
        ).alias("top")
    )
