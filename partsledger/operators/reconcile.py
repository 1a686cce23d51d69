"""Price-list reconciliation: staging, de-duplication, replacement chains,
synthetic terminal parts and per-list statistics.

Every operator works on all lists at once; every key starts with
``price_list_id``. Nothing is collected to the driver and no window runs over
a whole list, because one list may hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.functions.grouping import collect_top_k
from partsledger.session import checkpoint_dir

# Longest replacement walk, counted in parts (A -> B -> C has length 3).
MAX_CHAIN_PARTS = 10

# NULL supersessions sort as this text when ranking duplicate rows.
NULL_SUPERSESSION_RANK = "ZZZZZZ"

LIST = "price_list_id"
PART = "part_number"


def _blank_to_null(col: str) -> Column:
    return F.when(F.col(col) == "", None).otherwise(F.col(col))


def stage_price_lines(lines: DataFrame) -> DataFrame:
    """One staged row per input row with reconciliation defaults.

    Empty optional strings become NULL, because the chain walk stops on NULL.
    A list holds each row number once, so ``item_id`` hashes the two.
    """
    return lines.select(
        LIST,
        "source_row_number",
        F.sha2(F.concat_ws("|", F.col(LIST), F.col("source_row_number").cast("string")), 256).alias("item_id"),
        "supplier_name",
        "brand",
        "location",
        "currency",
        PART,
        _blank_to_null("description").alias("description"),
        _blank_to_null("former_part_number").alias("former_part_number"),
        _blank_to_null("supersession").alias("supersession"),
        F.col("price").cast("decimal(15,4)").alias("original_price"),
        F.lit(None).cast("decimal(15,4)").alias("effective_price"),
        F.lit(0).cast("bigint").alias("supersession_chain_length"),
        F.lit("PENDING").alias("reconciliation_status"),
        F.lit(False).alias("is_synthetic"),
    )


def deduplicate_parts(lines: DataFrame) -> DataFrame:
    """One row per (list, part): the dearest line, with the group's lowest supersession.

    The survivor ranks by price descending (NULL last), supersession ascending
    (NULL as 'ZZZZZZ'), then source row. Ranking text takes a sort. Most parts
    occur once in a list, so the lines are dealt by part before it: narrow rows
    are shuffled, and each task sorts its own parts instead of a whole input split.
    """
    sup = _blank_to_null("supersession")
    rank = F.struct(
        F.col("price").isNull().alias("r0"),
        (-F.col("price")).alias("r1"),
        F.coalesce(sup, F.lit(NULL_SUPERSESSION_RANK)).alias("r2"),
        F.col("source_row_number").alias("r3"),
        F.col("source_row_number").alias("source_row_number"),
        F.col("price").alias("price"),
        F.col("description").alias("description"),
    )
    dealt = lines.select(LIST, PART, "supersession", "price", "source_row_number", "description").repartition(LIST, PART)
    grouped = dealt.select(LIST, PART, sup.alias("supersession"), rank.alias("_rank")).groupBy(LIST, PART).agg(
        F.min("_rank").alias("_win"),
        F.min("supersession").alias("supersession"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return grouped.select(
        LIST,
        PART,
        F.col("_win.source_row_number").alias("source_row_number"),
        F.col("_win.price").cast("decimal(15,4)").alias("original_price"),
        "supersession",
        F.col("_win.description").alias("description"),
        "group_size",
    )


def duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """DUPLICATE_PART_NUMBER rows for repeated parts whose copies disagree."""
    lines = lines.select(LIST, PART, "price", _blank_to_null("supersession").alias("supersession")).repartition(LIST, PART)
    sup = F.col("supersession")
    variant = F.struct(
        F.col("price").isNull().alias("k0"),
        (-F.col("price")).alias("k1"),
        sup.isNull().alias("k2"),
        sup.alias("k3"),
        F.col("price").cast("decimal(15,4)").alias("price"),
        sup.alias("supersession"),
    )
    # A part whose copies differ has a lowest and a highest price or supersession; only such parts are collected.
    differs = (F.min("price") < F.max("price")) | (F.min(sup) < F.max(sup)) | (F.min(sup.isNull()) < F.max(sup.isNull()))
    disputed = lines.groupBy(LIST, PART).agg(differs.alias("differs")).where("differs").select(LIST, PART)
    grouped = lines.join(disputed, [LIST, PART], "left_semi").groupBy(LIST, PART).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("price").alias("distinct_prices"),
        (F.countDistinct(sup) + F.max(sup.isNull().cast("int"))).alias("distinct_supersessions"),
        F.max("price").cast("decimal(15,4)").alias("resolved_price"),
        F.min(sup).alias("resolved_supersession"),
        F.sort_array(F.collect_list(variant)).alias("_variants"),
    )
    return grouped.select(
        LIST,
        PART,
        F.lit("DUPLICATE_PART_NUMBER").alias("error_type"),
        "occurrences",
        F.col("distinct_prices").cast("bigint"),
        F.col("distinct_supersessions").cast("bigint"),
        "resolved_price",
        "resolved_supersession",
        F.transform("_variants", lambda v: F.struct(v["price"].alias("price"), v["supersession"].alias("supersession"))).alias("variants"),
    )


def materialize_parts(parts: DataFrame) -> DataFrame:
    """Checkpoint de-duplicated parts, which the chain walk and the joins after it all read.

    Spark remembers how a checkpoint is partitioned only if adaptive execution
    did not plan it. Later joins by list and part then find the parts in place
    instead of shuffling all of them again.
    """
    spark = parts.sparkSession
    checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return parts.repartition(LIST, PART).checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def resolve_chains(parts: DataFrame, max_parts: int = MAX_CHAIN_PARTS) -> DataFrame:
    """Walk each part's replacements inside its list, one join per step.

    ``parts`` is the (ideally materialized) output of :func:`deduplicate_parts`.
    Only unfinished walks stay in the frontier, and a step looks only among the
    parts that some part names as its replacement. Each step is checkpointed to
    the shared checkpoint folder, which cuts the lineage and lets the loop stop
    as soon as no walk is left; the bound is the chain limit, not the data.
    """
    checkpoint_dir(parts.sparkSession)
    named = parts.where(F.col("supersession").isNotNull()).select(LIST, F.col("supersession").alias(PART)).distinct()
    lookup = parts.select(LIST, PART, "supersession", "original_price").join(named, [LIST, PART], "left_semi").select(
        F.col(LIST).alias("_l"),
        F.col(PART).alias("_p"),
        F.col("supersession").alias("_next"),
        F.col("original_price").alias("_price"),
    ).checkpoint(eager=True)
    frontier = parts.where(F.col("supersession").isNotNull() & (F.col("supersession") != F.col(PART))).select(
        LIST,
        F.col(PART).alias("origin_part"),
        F.array(F.col(PART)).alias("chain_path"),
        F.col("supersession").alias("next_part"),
        F.col("original_price").alias("effective_price"),
        F.lit(False).alias("is_circular"),
        F.lit(True).alias("terminal_in_list"),
    )
    finished = []
    for _ in range(max_parts - 1):
        stepped = frontier.join(
            lookup, (frontier[LIST] == lookup["_l"]) & (frontier["next_part"] == lookup["_p"]), "left"
        ).select(
            LIST,
            "origin_part",
            F.concat("chain_path", F.array("next_part")).alias("chain_path"),
            F.col("_next").alias("next_part"),
            F.coalesce("_price", "effective_price").alias("effective_price"),
            F.array_contains("chain_path", F.col("next_part")).alias("is_circular"),
            F.col("_p").isNotNull().alias("terminal_in_list"),
        ).checkpoint(eager=True)
        done = F.col("next_part").isNull() | F.col("is_circular") | (F.size("chain_path") >= max_parts)
        finished.append(stepped.where(done))
        frontier = stepped.where(~done)
        if frontier.isEmpty():
            break
    walks = finished[0]
    for piece in finished[1:]:
        walks = walks.unionByName(piece)
    return walks.select(
        LIST,
        "origin_part",
        F.element_at("chain_path", -1).alias("terminal_part"),
        F.size("chain_path").cast("bigint").alias("chain_length"),
        "chain_path",
        F.col("effective_price").cast("decimal(15,4)").alias("effective_price"),
        "is_circular",
        F.col("next_part").alias("unresolved_supersession"),
        "terminal_in_list",
    )


def cycle_errors(walks: DataFrame) -> DataFrame:
    """One CIRCULAR_SUPERSESSION error per walk that revisits a part."""
    return walks.where("is_circular").select(
        LIST,
        F.col("origin_part").alias(PART),
        F.lit("CIRCULAR_SUPERSESSION").alias("error_type"),
        F.concat(F.lit("Circular chain: "), F.array_join("chain_path", " → ")).alias("error_message"),
        F.col("chain_path").alias("path"),
        F.col("chain_length").alias("depth"),
    )


def _synthetic_groups(walks: DataFrame) -> DataFrame:
    """Per missing terminal: its parents' walk prices, highest first."""
    parents = walks.where(~F.col("is_circular") & ~F.col("terminal_in_list"))
    return parents.groupBy(LIST, F.col("terminal_part").alias(PART)).agg(
        F.count(F.lit(1)).alias("parent_count"),
        F.max("effective_price").alias("max_price"),
        F.min("effective_price").alias("min_price"),
        F.min(
            F.struct(
                F.col("effective_price").isNull().alias("k0"),
                (-F.col("effective_price")).alias("k1"),
                F.col("origin_part").alias("origin_part"),
            )
        )["origin_part"].alias("price_source"),
    )


def synthetic_conflicts(walks: DataFrame, top: int = 10) -> DataFrame:
    """AMBIGUOUS_SYNTHETIC_PRICE where the parents of a missing part disagree.

    The ten dearest parents come from a per-group top-k that Spark limits on
    the map side, so a terminal with very many parents stays cheap.
    """
    parents = walks.where(~F.col("is_circular") & ~F.col("terminal_in_list")).select(
        LIST, F.col("terminal_part").alias(PART), "origin_part", "effective_price"
    )
    groups = _synthetic_groups(walks).where(F.col("max_price") != F.col("min_price"))
    ranked = parents.join(groups.select(LIST, PART), [LIST, PART], "left_semi")
    top_parents = collect_top_k(
        ranked,
        [LIST, PART],
        [F.col("effective_price").desc_nulls_last(), F.col("origin_part")],
        top,
        F.struct("origin_part", "effective_price"),
    )
    return groups.join(top_parents, [LIST, PART]).select(
        LIST,
        PART,
        F.lit("AMBIGUOUS_SYNTHETIC_PRICE").alias("error_type"),
        F.col("parent_count").cast("bigint"),
        F.col("min_price").cast("decimal(15,4)"),
        F.col("max_price").cast("decimal(15,4)"),
        "price_source",
        F.col("top").alias("parent_parts"),
    )


def reconcile_items(parts: DataFrame, walks: DataFrame) -> DataFrame:
    """Reconciled rows of every list, including synthetic terminals.

    Carries ``chain_path`` and ``source_row_number`` for the audit and item
    views; :func:`reconciled_rows` projects the published columns.
    """
    synth = _synthetic_groups(walks)
    repriced = synth.select(LIST, F.col(PART).alias("terminal_part"), F.col("max_price").alias("_synthetic_price"))
    walk_cols = walks.join(repriced, [LIST, "terminal_part"], "left").select(
        LIST,
        "_synthetic_price",
        F.col("origin_part").alias(PART),
        F.col("terminal_part").alias("_terminal"),
        F.col("chain_length").alias("_length"),
        F.col("chain_path"),
        F.col("effective_price").alias("_walk_price"),
        F.col("is_circular").alias("_circular"),
    )
    joined = parts.join(walk_cols, [LIST, PART], "left")
    sup = F.col("supersession")
    status = (
        F.when(sup.isNull(), F.lit("NO_SUPERSESSION"))
        .when(sup == F.col(PART), F.lit("PENDING"))
        .when(F.col("_circular"), F.lit("CIRCULAR_REF"))
        .otherwise(F.lit("OK"))
    )
    is_ok = sup.isNotNull() & (sup != F.col(PART)) & ~F.col("_circular")
    inherited = F.when(
        is_ok & (F.col("_walk_price") != F.col("original_price")), F.col("_terminal")
    )
    effective = (
        F.when(sup.isNull(), F.col("original_price"))
        .when(sup == F.col(PART), F.lit(None))
        .when(F.col("_circular"), F.col("original_price"))
        .otherwise(F.coalesce(F.col("_synthetic_price"), F.col("_walk_price")))
    )
    own = joined.select(
        LIST,
        PART,
        "source_row_number",
        "original_price",
        effective.cast("decimal(15,4)").alias("effective_price"),
        "supersession",
        F.lit(None).cast("string").alias("former_part_number"),
        F.when(is_ok, F.col("_terminal")).alias("terminal_part_number"),
        F.when(is_ok | F.col("_circular"), F.col("_length")).otherwise(F.lit(0)).cast("bigint").alias("supersession_chain_length"),
        inherited.alias("price_inherited_from"),
        status.alias("reconciliation_status"),
        F.lit(False).alias("is_synthetic"),
        "description",
        F.col("chain_path"),
    )
    synthetic_rows = synth.select(
        LIST,
        PART,
        F.lit(None).cast("bigint").alias("source_row_number"),
        F.col("max_price").cast("decimal(15,4)").alias("original_price"),
        F.col("max_price").cast("decimal(15,4)").alias("effective_price"),
        F.lit(None).cast("string").alias("supersession"),
        F.col("price_source").alias("former_part_number"),
        F.col(PART).alias("terminal_part_number"),
        F.lit(0).cast("bigint").alias("supersession_chain_length"),
        F.col("price_source").alias("price_inherited_from"),
        F.lit("OK").alias("reconciliation_status"),
        F.lit(True).alias("is_synthetic"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("array<string>").alias("chain_path"),
    )
    return own.unionByName(synthetic_rows)


RECONCILED_COLUMNS = (
    LIST, PART, "original_price", "effective_price", "supersession", "former_part_number",
    "terminal_part_number", "supersession_chain_length", "price_inherited_from",
    "reconciliation_status", "is_synthetic", "description",
)


def reconciled_rows(items: DataFrame) -> DataFrame:
    return items.select(*RECONCILED_COLUMNS)


def list_statistics(items: DataFrame, parts: DataFrame, lists: DataFrame) -> DataFrame:
    """Per-list counters after reconciliation; the ledger is a small dimension."""
    counts = items.groupBy(LIST).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(F.col("reconciliation_status").isin("OK", "NO_SUPERSESSION")).alias("reconciled_items"),
        F.count_if(F.col("reconciliation_status") == "CIRCULAR_REF").alias("items_with_errors"),
        F.count_if("is_synthetic").alias("synthetic_items_added"),
    )
    dups = parts.groupBy(LIST).agg(
        F.count_if(F.col("group_size") > 1).alias("duplicates_found"),
        F.sum(F.col("group_size") - 1).alias("duplicates_removed"),
    )
    ledger = lists.select(LIST, "supplier", "brand")
    return counts.join(dups, LIST, "left").join(ledger, LIST, "left").select(
        LIST,
        "supplier",
        "brand",
        F.col("total_items").cast("bigint"),
        F.col("reconciled_items").cast("bigint"),
        F.col("items_with_errors").cast("bigint"),
        F.col("synthetic_items_added").cast("bigint"),
        F.coalesce("duplicates_found", F.lit(0)).cast("bigint").alias("duplicates_found"),
        F.coalesce("duplicates_removed", F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.lit("COMPLETED").alias("reconciliation_status"),
    )


def inheritance_audit(items: DataFrame) -> DataFrame:
    """Parts whose effective price came from the end of their chain."""
    differs = ~F.col("effective_price").eqNullSafe(F.col("original_price"))
    return items.where(~F.col("is_synthetic") & (F.col("reconciliation_status") == "OK") & differs).select(
        LIST,
        PART,
        "original_price",
        "effective_price",
        "price_inherited_from",
        F.col("chain_path").alias("supersession_chain"),
        F.size("chain_path").cast("bigint").alias("chain_length"),
    )
