"""Runs that load archived price files, read from their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.functions.ordered import forward_fill

# Running counters of a progress line; those still at 0 are left out of it.
COUNTERS = ("folders_processed", "files_found", "files_processed", "files_skipped", "files_failed", "invalid_filenames")

# The state that a file's log message leaves it in.
STATES = {"File queued": "pending", "File loaded": "completed", "File failed": "failed", "File skipped": "skipped", "Invalid file name": "invalid_name"}


def backfill_report(lines: DataFrame) -> DataFrame:
    """What to look at after each run: ``log_id``, ``part``, ``item``, ``detail``, ``value``.

    * ``invalid name``: a folder, a file name in it that cannot be read, and how often it came up
    * ``failure``: a file, its last error, and how often it failed
    * ``counter``: a counter and its last value; runs that were killed have those they had reached

    ``lines`` are parsed log lines.
    """
    field = F.col("fields")
    placed = forward_fill(lines.withColumn("folder", F.when(F.col("message") == "Folder opened", field["folder"])), "log_id", "line_no", ["folder"])
    names = placed.where(F.col("message") == "Invalid file name").groupBy(
        "log_id", F.lit("invalid name").alias("part"), F.coalesce("folder", F.lit("(none)")).alias("item"), field["file"].alias("detail")
    ).agg(F.count("*").alias("value"))
    failures = lines.where(F.col("message") == "File failed").groupBy("log_id", F.lit("failure").alias("part"), field["file"].alias("item")).agg(
        F.max_by(field["error"], "line_no").alias("detail"), F.count("*").alias("value")
    )
    counted = [F.struct(F.lit(c).alias("item"), field[c].try_cast("bigint").alias("value")) for c in COUNTERS]
    progress = lines.select("log_id", "line_no", F.when(F.col("message") == "Progress", True).alias("told"), F.explode(F.array(*counted)).alias("c"))
    reached = F.max_by("c.value", F.when(F.col("told") & F.col("c.value").isNotNull(), F.col("line_no")))
    counters = progress.groupBy("log_id", F.lit("counter").alias("part"), F.col("c.item").alias("item")).agg(
        F.lit(None).cast("string").alias("detail"), F.coalesce(reached, F.lit(0)).alias("value")
    )
    return names.unionByName(failures).unionByName(counters)


def file_states(lines: DataFrame) -> DataFrame:
    """The state in which the runs left each file: ``filename``, ``state``, ``reason``, ``changed_at``, ``runs``, ``price_list_id``.

    A loaded file stays completed, whatever later runs say about it. Otherwise
    its last message counts, so a file that failed and was queued again is
    pending, also when that run was killed.
    """
    states = F.create_map(*[F.lit(x) for pair in STATES.items() for x in pair])
    field = F.col("fields")
    events = lines.withColumn("state", states[F.col("message")]).where(F.col("state").isNotNull() & field["file"].isNotNull())
    order = F.struct((F.col("state") == "completed").alias("done"), "timestamp", "log_id", "line_no")
    last = F.max_by(F.struct("state", F.coalesce(field["error"], field["reason"]).alias("reason"), "timestamp", field["price_list_id"].alias("price_list_id")), order)
    return events.groupBy(field["file"].alias("filename")).agg(last.alias("e"), F.count_distinct("log_id").alias("runs")).select(
        "filename", "e.state", "e.reason", F.col("e.timestamp").alias("changed_at"), "runs", "e.price_list_id"
    )
