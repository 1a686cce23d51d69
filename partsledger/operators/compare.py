"""Comparisons across price lists: failed lists, changes between lists, and known replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsledger.session import materialize


def failed_lists(attempts: DataFrame, lists: DataFrame, lines: DataFrame) -> DataFrame:
    """Lists whose latest processing attempt failed, with its end, its error and their staged rows."""
    latest = attempts.groupBy("price_list_id").agg(
        F.max_by(F.struct("status", "finished_at", "error"), F.struct("started_at", "attempt_seq")).alias("a")
    )
    failed = lists.join(latest.where(F.col("a.status") == "FAILED"), "price_list_id")
    staged = lines.join(failed.select("price_list_id"), "price_list_id", "left_semi").groupBy("price_list_id").agg(F.count("*").alias("rows"))
    return failed.join(staged, "price_list_id", "left").select(
        "price_list_seq", "price_list_id", "supplier", "brand", "source_filename", F.col("a.status").alias("status"),
        F.col("a.finished_at").alias("failed_at"), F.col("a.error").alias("error"), F.coalesce("rows", F.lit(0)).cast("long").alias("staged_rows"),
    )


def previous_lists(lists: DataFrame) -> DataFrame:
    """Each list with the one before it of the same supplier, brand and currency; lists of one date share theirs."""
    key = ["supplier", "brand", "currency"]
    dates = lists.groupBy(*key, "valid_from_date").agg(F.max_by("price_list_id", "price_list_seq").alias("newest"))
    before = dates.withColumn("previous_price_list_id", F.lag("newest").over(Window.partitionBy(*key).orderBy("valid_from_date")))
    return lists.join(before.where("previous_price_list_id IS NOT NULL"), [*key, "valid_from_date"]).select(
        "price_list_seq", "price_list_id", "previous_price_list_id"
    )


def list_changes(items: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per part whose price or presence differs from the previous list.

    Both sides meet in one aggregate by (list, part), so a part in only one of
    them needs no outer join. A price of 0 counts as none.
    """
    price = F.when(F.col("effective_price") != 0, F.col("effective_price"))
    own = items.where(~F.col("is_synthetic")).select(F.col("price_list_id").alias("item_list"), "part_number", price.alias("price"))
    pairs = previous_lists(lists)
    # A list's items are the new side of its own comparison and the old side of the next lists', all in one pass.
    sides = F.array(*[F.struct(F.col(c).alias("item_list"), F.lit(n).alias("side")) for n, c in ((1, "price_list_id"), (2, "previous_price_list_id"))])
    both = own.join(pairs.select("*", F.inline(sides)), "item_list").groupBy(*pairs.columns, "part_number").agg(
        F.sum("side").alias("sides"),
        F.max(F.when(F.col("side") == 2, F.col("price"))).alias("old_price"),
        F.max(F.when(F.col("side") == 1, F.col("price"))).alias("new_price"),
    )
    change = (
        F.when(F.col("sides") == 1, "NEW").when(F.col("sides") == 2, "DROPPED")
        .when(F.col("new_price") > F.col("old_price"), "DEARER").when(F.col("new_price") < F.col("old_price"), "CHEAPER")
        .when(F.col("old_price").isNull() & F.col("new_price").isNotNull(), "PRICED")
        .when(F.col("old_price").isNotNull() & F.col("new_price").isNull(), "UNPRICED")
    )
    before, after = F.col("old_price").cast("double"), F.col("new_price").cast("double")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *pairs.columns, "part_number", "change", "old_price", "new_price", (100 * (after - before) / before).alias("change_percent")
    )


def master_supersessions(parts: DataFrame, lists: DataFrame) -> DataFrame:
    """The latest stated successor of each part of a brand, followed to the last part.

    Each round joins the unfinished walks to where their targets' walks have
    come, which doubles their length. A chain that ends has parts at every
    distance from its end, so once a round finishes none, the rest are cycles.
    """
    key = ["brand", "part_number"]
    stated = parts.where("supersession IS NOT NULL AND supersession != part_number").join(
        lists.select("price_list_id", "brand", "valid_from_date", "price_list_seq"), "price_list_id"
    )
    latest = materialize(
        stated.groupBy(*key).agg(
            F.max_by(F.struct("supersession", "valid_from_date"), F.struct("valid_from_date", "price_list_seq")).alias("s"),
            F.count_distinct("supersession").alias("alternatives"),
        ).select(*key, F.col("s.supersession").alias("successor"), F.col("s.valid_from_date").alias("stated_on"), "alternatives")
    )
    known = latest.select("brand", F.col("part_number").alias("target"), F.lit(False).alias("ends"))
    walks = latest.select(*key, F.col("successor").alias("target"), F.lit(1).cast("long").alias("steps")).join(known, ["brand", "target"], "left")
    walks = materialize(walks.select(*key, "target", "steps", F.coalesce("ends", F.lit(True)).alias("ends")))
    open_walks = walks.where("NOT ends").count()
    while open_walks:
        further = walks.select("brand", F.col("part_number").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"), F.col("ends").alias("there"))
        moved = walks.where("NOT ends").join(further, ["brand", "target"]).select(
            *key, F.col("next").alias("target"), (F.col("steps") + F.col("more")).alias("steps"), F.col("there").alias("ends")
        )
        walks = materialize(walks.where("ends").unionByName(moved))
        left = walks.where("NOT ends").count()
        if left == open_walks:
            break
        open_walks = left
    return latest.join(walks, key).select(
        *key, "successor", "stated_on", "alternatives", F.when(F.col("ends"), F.col("target")).alias("terminal_part"),
        F.when(F.col("ends"), F.col("steps")).alias("steps"), (~F.col("ends")).alias("is_circular"),
    )
