"""Quality rules: counts within a document, and lines that its host repeats.

``measure`` counts words, symbols, repeated lines and repeated word windows.
``judge_documents`` adds the cross-document rule: normalised lines are hashed,
the distinct documents that hold each line are counted per host, lines above
the limit are removed, and a document that such lines nearly fill is rejected.

The limit is a share of the host's documents, so it means the same for a host
of any size. Exact copies count as one document, and the first document that
holds a line keeps it; so removing copies is left to de-duplication, and no
text vanishes from the corpus.

A NULL text has no words and fails the base rules. A NULL host is a host of
its own. Repeated rows get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.llm.store import discard, stored
from partsledger.llm.text import SPACE, let, lines_with_words, words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Base rules: fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# A line is over the limit when more than this share of its host's documents hold it, and more than this many.
LINE_SHARE = 0.01
LINE_DOCUMENTS = 10
# A document is depleted when at least this share of its words stands in removed lines.
DEPLETED_SHARE = 0.8


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Number of words inside three-word windows that occur more than once."""
    starts = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS),
        lambda i: F.struct(F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW_WORDS)]).alias("window"), i.alias("at")),
    )
    neighbours = let(
        F.sort_array(starts),
        lambda s: F.zip_with(
            F.slice(s, F.lit(1), F.size(s) - 1),
            F.slice(s, F.lit(2), F.size(s) - 1),
            lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])),
        ),
    )
    repeated = F.sort_array(F.array_distinct(F.flatten(F.filter(neighbours, lambda p: p.isNotNull()))))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct(
            (acc["n"] + at + WINDOW_WORDS - F.greatest(acc["end"], at)).alias("n"), (at + WINDOW_WORDS).alias("end")
        ),
    )["n"]
    return F.when(F.size(tokens) > WINDOW_WORDS, covered).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _words_in_repeated_windows(w).cast("long").alias("n_repeat_words")
        ),
    )
    repeats = let(lines_with_words(text), lambda held: F.size(held) - F.size(F.array_distinct(held)))
    own = {
        "n_words": F.col("_counted.n_words"),
        "word_chars": (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": repeats.cast("long"),
        "n_repeat_words": F.col("_counted.n_repeat_words"),
    }
    measured = docs.withColumn("_counted", counted).withColumns(own).drop("_counted")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed)


def _normalised(line: Column) -> Column:
    """Lower case, digits as 0 and single spaces, so that trivial variants of a line agree."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), SPACE + "+", " "), "[0-9]", "0"))


def _document_key() -> list[Column]:
    return [F.col("source").alias("_host"), F.xxhash64("text").alias("_content")]


def _line_hashes(text: Column) -> Column:
    return F.transform(lines_with_words(text), lambda line: F.xxhash64(_normalised(line)))


def host_lines(docs: DataFrame) -> DataFrame:
    """Each distinct line of each distinct document per host, with its number of words."""
    lines = F.transform(
        lines_with_words(F.col("text")),
        lambda line: F.struct(F.xxhash64(_normalised(line)).alias("line"), F.size(words(line)).alias("words")),
    )
    each = docs.select(*_document_key(), "doc_id", F.explode(F.array_distinct(lines)).alias("l"))
    return each.groupBy("_host", "_content", F.col("l.line").alias("_line")).agg(
        F.max("l.words").alias("words"), F.min("doc_id").alias("doc_id")
    )


def removed_lines(docs: DataFrame) -> DataFrame:
    """Per distinct document: the hashes of its lines over the limit and the share of words they hold."""
    lines = stored(host_lines(docs))
    sizes = lines.select("_host", "_content").distinct().groupBy("_host").agg(F.count("*").alias("documents"))
    frequent = (
        lines.groupBy("_host", "_line")
        .agg(F.count("*").alias("held_by"), F.min(F.struct("doc_id", "_content")).alias("first"))
        .where(F.col("held_by") > LINE_DOCUMENTS)
        .alias("f")
        .join(sizes.alias("s"), F.col("f._host").eqNullSafe(F.col("s._host")))
        .where(F.col("held_by") > LINE_SHARE * F.col("documents"))
        .select("f._host", "f._line", F.col("first._content").alias("_first"))
    )
    frequent = stored(frequent)
    over = (
        lines.alias("l")
        .join(
            frequent.alias("f"),
            F.col("l._host").eqNullSafe(F.col("f._host"))
            & (F.col("l._line") == F.col("f._line"))
            & (F.col("l._content") != F.col("f._first")),
        )
        .groupBy("l._host", "l._content")
        .agg(F.collect_set("l._line").alias("_removed"), F.sum("l.words").alias("_removed_words"))
    )
    removed = stored(over)
    discard(lines, frequent)
    return removed


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add the counts of ``measure``, ``n_removed_lines``, ``text_kept`` (the text without removed lines) and ``kept``.

    ``docs`` needs doc_id, text and source; its other columns pass through,
    and those named like a result column are replaced.
    """
    docs = docs.drop("n_removed_lines", "text_kept", "kept")
    removed = removed_lines(docs).alias("r")
    keyed = measure(docs).withColumn("_content", F.xxhash64("text")).alias("d")
    joined = keyed.join(
        removed, F.col("d.source").eqNullSafe(F.col("r._host")) & (F.col("d._content") == F.col("r._content")), "left"
    )
    depleted = F.coalesce(F.col("r._removed_words"), F.lit(0)) >= DEPLETED_SHARE * F.greatest(F.col("n_words"), F.lit(1))
    without = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.col("r._removed"), F.xxhash64(_normalised(line)))),
        "\n",
    )
    names = [F.col(f"d.`{c}`") for c in keyed.columns if c != "_content"]
    return joined.select(
        *names,
        F.coalesce(F.size("r._removed"), F.lit(0)).cast("long").alias("n_removed_lines"),
        F.when(F.col("r._removed").isNull(), F.col("text")).otherwise(without).alias("text_kept"),
        (~F.col("base_failed") & ~depleted).alias("kept"),
    )
