"""How far the vocabulary of each source of documents lies from those of the others.

Texts are cut into terms and counted by Arrow's own functions, batch by batch,
and Spark adds up the partial counts. Every source then gives each term of its
language a smoothed share in whole billionths. The shares are compared in
shards of terms, each a matrix of sources and terms, whose sums add up to the
distances. All figures are integers, so a result never depends on the order of
the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsledger.llm.shingles import text_chunks
from partsledger.llm.store import stored

# Everything but letters: ASCII characters other than A-Z and a-z.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Shares are counted in parts of this number, and each term is taken to occur so often more in each source.
WHOLE, EXTRA = 1_000_000_000, 5
# Sources times terms in one shard.
CELLS = 200_000
# Partial counts that a task merges before it passes them on.
MERGED = 1_000_000


def _partial_counts(part: pa.RecordBatch) -> list[pa.Table]:
    """Occurrences of each term by language and source, and the documents that hold it.

    A row without a term stands for every language and source with documents.
    """
    keys = pa.table({"lang": part["lang"], "source": part["source"], "document": np.arange(part.num_rows)})
    terms = pc.split_pattern_regex(pc.ascii_lower(part["text"].cast(pa.string())), pattern=BETWEEN_TERMS)
    flat = pc.list_flatten(terms).dictionary_encode()
    found = pa.table({"document": pc.list_parent_indices(terms), "term": flat.indices})
    found = found.group_by(["document", "term"]).aggregate([([], "count_all")])
    places = keys.select(["lang", "source"]).take(found["document"])
    found = pa.table({"lang": places["lang"], "source": places["source"], "term": flat.dictionary.take(found["term"].combine_chunks()), "n": found["count_all"], "docs": np.ones(len(found), np.int64)})
    groups = keys.group_by(["lang", "source"]).aggregate([])
    none = np.zeros(len(groups), np.int64)
    whole = pa.table({"lang": groups["lang"], "source": groups["source"], "term": pa.nulls(len(groups), pa.string()), "n": none, "docs": none})
    return [found.filter(pc.not_equal(found["term"], "")), whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.Table] = []

    def merged() -> pa.Table:
        sums = pa.concat_tables(waiting).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return sums.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(COUNTS.names).cast(COUNTS)

    for batch in batches:
        for part, _ in text_chunks(batch, "text"):
            waiting += _partial_counts(part)
            if sum(map(len, waiting)) > MERGED:
                waiting = [merged()]
                if len(waiting[0]) > MERGED // 2:
                    yield from waiting.pop().to_batches(100_000)
    if waiting:
        yield from merged().to_batches(100_000)


COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences in ``docs`` documents for each ``lang``, ``source`` and ``term``; term NULL for each group itself."""
    columns = [F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")]
    rows = docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    partial = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole billionths, rounded down, plus one."""
    above = (n + EXTRA).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    below = (total + EXTRA * terms).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _distances(shard: pa.Table) -> pa.Table:
    """The summed differences of all pairs of sources over the terms of a shard.

    Rows without a term give each source's share of a term it lacks.
    """
    lacks = shard.filter(pc.is_null(shard["term"])).sort_by("source")
    has = shard.filter(pc.is_valid(shard["term"]))
    sources = lacks["source"].combine_chunks()
    terms = has["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(lacks["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(has["source"].combine_chunks(), sources).to_numpy(), terms.indices.to_numpy()] = has["share"].to_numpy()
    values = [np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(sources))]
    left, right = np.triu_indices(len(sources), 1)
    lang = shard["lang"].combine_chunks()[:1].take(pa.array(np.zeros(len(left), np.int64)))
    return pa.table({"lang": lang, "a": sources.take(pa.array(left)), "b": sources.take(pa.array(right)), "value": np.concatenate([np.empty(0, np.int64), *values])})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Per language and source: its distance from each other source, and the terms it favours most.

    Rows are ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. In
    part ``pair`` the item is another source of the language; in part ``term``
    one of the ``top_terms`` terms whose share lies furthest above that in the
    whole language. Only terms in ``least_documents`` documents of a language
    count. NULL text, language and source are read as empty; repeated rows
    count again; other columns are not read.
    """
    counts = stored(count_terms(docs))
    found = counts.where("term IS NOT NULL")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).drop("docs"))
    known = stored(found.drop("docs").join(kept, ["lang", "term"]))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    totals = known.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    in_lang = F.count("*").over(Window.partitionBy("lang"))
    groups = stored(groups.withColumn("shards", F.ceil(in_lang * F.col("terms") / CELLS).cast("int")))
    shares = known.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))

    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard")
    lacking = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    every_shard = F.explode(F.sequence(F.lit(0), F.greatest(F.col("shards") - 1, F.lit(0)))).alias("shard")
    sharded = shares.select("lang", shard, "source", "term", "share").union(
        groups.select("lang", every_shard, "source", F.lit(None).cast("string").alias("term"), lacking.cast("long").alias("share"))
    )
    distances = sharded.groupBy("lang", "shard").applyInArrow(_distances, "lang string, a string, b string, value long")
    sums = stored(distances.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = sums.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value").union(
        sums.select("lang", F.col("b").alias("source"), F.lit("pair").alias("part"), F.col("a").alias("item"), "value")
    )

    above = F.col("share") - share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    favoured = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    return _ranked(pairs).union(_ranked(favoured).where(F.col("rank") <= top_terms))
