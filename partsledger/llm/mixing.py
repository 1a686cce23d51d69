"""Mix sources to target weights by entropy balancing.

``source_targets`` shares out the corpus's words by source weight. Of all ways
to weigh documents that meet those word constraints, the one nearest to equal
weights in relative entropy gives each document the rate ``exp(tilt)`` of its
source. ``balance`` finds the tilts: Newton steps on the convex dual, each a
distributed sum over the documents.

Rates become whole copies. A source's largest documents (each over 1% of its
words, so under a hundred) are rounded one after the other, every one making
up for the error so far. The others take the rate's whole part, and one copy
more where a hash of their id is below a threshold, which is set so that the
source's words meet the target. Reruns give the same copies.

A NULL text has no words and is taken at the rate of its source. NULL sources
form one source, the last. Repeated rows get equal copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsledger.llm.store import stored
from partsledger.llm.text import WORD

# Sources in code point order weigh this much, over and over.
WEIGHTS = (1, 2, 3)
# No document or source is taken more often than this.
MOST_COPIES = 3
TOLERANCE = 1e-9
NEWTON_STEPS = 50
LARGE_SHARE = 0.01
BINS = 1024


def text_size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def source_targets(sized: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: its share of all words by weight, at most three times its size.

    What the cap cuts off goes to the other sources by weight. That has a
    closed form: in order of cap per weight, a source is capped while the
    level that remains for it and all later ones reaches its cap.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (order % len(WEIGHTS) + 1).cast("int"))
    cap = MOST_COPIES * F.col("source_size")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    upto = by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.sum("cap").over(upto) + F.col("cap")) / (
        F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    )
    levelled = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
    shared = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything)
    target = F.least(F.col("cap").cast("double"), F.coalesce(shared * F.col("weight"), F.col("cap").cast("double")))
    return levelled.select("source", "source_size", target.alias("target"))


def balance(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` the ``tilt`` at which ``sum(size * exp(tilt))`` over a source's documents is its target.

    A source without words has nothing to balance: its tilt is 0.
    """
    tilts = stored(targets.withColumn("tilt", F.lit(0.0)))
    for _ in range(NEWTON_STEPS):
        taken = (
            sized.alias("d")
            .join(tilts.alias("t"), _same("d.source", "t.source"))
            .groupBy("t.source", "t.source_size", "t.target", "t.tilt")
            .agg(F.sum(F.col("d.size") * F.exp("t.tilt")).alias("slope"))
        )
        gap = F.col("slope") - F.col("target")
        step = F.when(F.col("target") > 0, gap / F.col("slope")).otherwise(0.0)
        stepped = stored(taken.withColumn("gap", F.abs(step)).withColumn("tilt", F.col("tilt") - step))
        tilts = stepped.select("source", "source_size", "target", "tilt")
        if (stepped.agg(F.max("gap")).first()[0] or 0.0) < TOLERANCE:
            break
    return tilts


def _draw(doc_id: Column) -> Column:
    """A fixed number from 0 to 2**40 - 1 for each document id."""
    return F.xxhash64(doc_id, F.lit("mix")).bitwiseAND((1 << 40) - 1)


def _is_large() -> Column:
    return F.col("size") > LARGE_SHARE * F.col("source_size")


def _round_large(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """Copies of each source's large documents, rounded from the largest down with the error carried on."""
    rows = (
        sized.alias("d").join(rates.alias("r"), _same("d.source", "r.source"))
        .select("d.source", "d.doc_id", "d.size", "r.source_size", "r.rate").where(_is_large())
        .groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows"), F.first("rate").alias("rate"))
    )
    listed = rows.groupBy("source").agg(
        F.first("rate").alias("rate"), F.sort_array(F.collect_list(F.struct("size", "doc_id", "rows")), asc=False).alias("large")
    )
    start = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<struct<doc_id:bigint,size:bigint,copies:int>>").alias("out")
    )

    def step(acc: Column, doc: Column) -> Column:
        size = doc["size"] * doc["rows"]
        owed = acc["owed"] + F.col("rate") * size
        copies = F.least(F.greatest(F.round(owed / size), F.lit(0.0)), F.lit(float(MOST_COPIES))).cast("int")
        taken = F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), copies.alias("copies"))
        return F.struct((owed - copies * size).alias("owed"), F.concat(acc["out"], F.array(taken)).alias("out"))

    rounded = listed.select("source", F.aggregate("large", start, step).alias("r"))
    return rounded.select("source", F.col("r.owed").alias("owed"), F.explode("r.out").alias("l")).select(
        "source", "owed", "l.doc_id", "l.size", "l.copies"
    )


def _thresholds(sized: DataFrame, rates: DataFrame, large: DataFrame) -> DataFrame:
    """Add ``threshold`` to ``rates``: small documents that draw less get one copy more than the rate's whole part."""
    owed = large.groupBy("source").agg(F.first("owed").alias("owed")).alias("o")
    small = (
        sized.alias("d").join(rates.alias("r"), _same("d.source", "r.source"))
        .select("d.source", "d.doc_id", "d.size", "r.source_size", "r.rate").where(~_is_large())
        .withColumn("draw", _draw(F.col("doc_id"))).withColumn("bin", F.shiftright("draw", 30))
    )
    bins = small.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rate").alias("rate"))
    whole = Window.partitionBy("source")
    upto = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = F.coalesce(F.col("owed"), F.lit(0.0)) + (F.col("rate") - F.floor("rate")) * F.col("all_words")
    crossing = stored(
        bins.select("*", F.sum("words").over(upto).alias("through"), F.sum("words").over(whole).alias("all_words")).alias("b")
        .join(owed, _same("b.source", "o.source"), "left")
        .select("b.*", extra.alias("extra"))
        .where((F.col("through") - F.col("words") < F.col("extra")) & (F.col("extra") <= F.col("through")))
        .select("source", "bin", "extra", (F.col("through") - F.col("words")).alias("before"))
    )
    # Only the bin where the sum crosses is put in order: about a thousandth of a source.
    inside = small.alias("s").join(crossing.alias("c"), _same("s.source", "c.source") & (F.col("s.bin") == F.col("c.bin")))
    by_draw = Window.partitionBy("source").orderBy("draw")
    cut = (
        inside.select("s.source", "s.draw", "s.size", "c.before", "c.extra")
        .groupBy("source", "draw", "before", "extra").agg(F.sum("size").alias("size"))
        .withColumn("through", F.col("before") + F.sum("size").over(by_draw))
        .groupBy("source")
        .agg(F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("extra"), F.col("draw") + 1)).alias("cut"), F.min("draw").alias("low"))
    )
    totals = bins.groupBy("source").agg(F.sum("words").alias("all_words")).alias("n")
    joined = (
        rates.alias("r")
        .join(cut.alias("c"), _same("r.source", "c.source"), "left")
        .join(owed, _same("r.source", "o.source"), "left")
        .join(totals, _same("r.source", "n.source"), "left")
    )
    beyond = F.when(extra > 0, F.lit(1 << 40)).otherwise(0)
    threshold = F.when(F.col("c.source").isNotNull() | F.col("low").isNotNull(), F.coalesce("cut", "low")).otherwise(beyond)
    return joined.select("r.*", F.coalesce(threshold, F.lit(0)).alias("threshold"))


def mix_plan(sized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rates and thresholds per source, and the copies of large documents, for ``doc_id, source, size`` rows."""
    sized = sized.select("doc_id", "source", "size")
    targets = stored(source_targets(sized))
    rates = stored(balance(sized, targets).withColumn("rate", F.when(F.col("target") > 0, F.exp("tilt")).otherwise(0.0)))
    large = stored(_round_large(sized, rates))
    return stored(_thresholds(sized, rates, large)), large


def copies(sized: DataFrame, plan: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have doc_id, source and size."""
    rates, large = plan
    sized = sized.drop("source_size", "target", "copies")
    joined = (
        sized.alias("d")
        .join(rates.alias("r"), _same("d.source", "r.source"), "left")
        .join(
            large.alias("l"),
            _same("d.source", "l.source") & _same("d.doc_id", "l.doc_id") & (F.col("d.size") == F.col("l.size")),
            "left",
        )
    )
    # Newton ends within a hair of a whole rate; without the nudge 3 could read as 2 and a full threshold.
    small = F.floor("r.rate") + (_draw(F.col("d.doc_id")) < F.col("r.threshold")).cast("int")
    taken = F.least(F.coalesce(F.col("l.copies"), small.cast("int")), F.lit(MOST_COPIES))
    return joined.select("d.*", "r.source_size", "r.target", taken.alias("copies"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents with doc_id, source and text."""
    sized = docs.withColumn("size", text_size(F.col("text")))
    return copies(sized, mix_plan(stored(sized.select("doc_id", "source", "size"))))
