"""Line de-duplication by templates, after the way log messages are parsed.

A line's place in the tree is its number of words and its first words, with
words that hold a digit read as variable. Inside such a leaf, a word is a
constant when a large enough share of the leaf's documents has it at the same
position, and a variable field otherwise. A line's template is its leaf and its
constants; a line that recurs word for word is a template as well. Templates
that enough documents share are boilerplate: their lines are dropped from every
document but the first that has them. The share makes a line's fate the same in
a small and a large table.

Programs share lines such as ``else:`` or ``import os`` without being copies.
Lines that look like code, or have very few words, stay.

Exact copies of a document count as one, so whole copies are left to document
de-duplication. A NULL text stays NULL. Repeated rows lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.llm.store import discard, stored
from partsledger.llm.text import words

# Leading words that lead to a leaf.
DEPTH = 3
# Documents that make a template boilerplate, and the fewest that make a word a constant.
LEAST_DOCUMENTS = 20
# Share of its leaf's documents that makes a word a constant.
WORD_SHARE = 0.3
# Constant words, with a letter in them, that a boilerplate line must have.
LEAST_CONSTANTS = 3
# Indented lines, lines that end in a bracket or separator, imports and assignments.
CODE = r"^[ \t]|[{}()\[\];:,=]\s*$|^(?:import|from|using|package|#include) | = "
# Share of a template's words that must be constants.
CONSTANT_SHARE = 0.6
VARIABLE = "<*>"


def _fields(line: Column) -> Column:
    return F.transform(words(line), lambda w: F.when(w.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(w))


def _lines(docs: DataFrame) -> DataFrame:
    """Each line with words: its document's hash, its position, words with variables masked, and leaf."""
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("at", "line")
    )
    fields = lines.where(~F.col("line").rlike(CODE)).select("doc_id", "content", "at", F.explode(F.array(_fields(F.col("line")))).alias("fields"))
    return fields.where(F.size("fields") > 0).withColumn(
        "leaf", F.xxhash64(F.size("fields"), F.slice("fields", 1, DEPTH))
    )


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """``content`` (hash of a text) and ``dropped`` (positions of its lines to drop)."""
    lines = _lines(docs)
    leaves = stored(
        lines.select("leaf", "content").distinct().groupBy("leaf").agg(F.count("*").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    )
    crowded = stored(lines.join(leaves.select("leaf"), "leaf").groupBy("leaf", "content", "at", "fields").agg(F.min("doc_id").alias("doc_id")))
    tokens = crowded.select("leaf", "content", "at", "doc_id", F.posexplode("fields").alias("slot", "word"))
    constants = stored(
        tokens.where(F.col("word") != VARIABLE)
        .select("leaf", "slot", "word", "content")
        .distinct()
        .groupBy("leaf", "slot", "word")
        .agg(F.count("*").alias("held_by"))
        .where(F.col("held_by") >= LEAST_DOCUMENTS)
        .join(leaves, "leaf")
        .where(F.col("held_by") >= WORD_SHARE * F.col("documents"))
        .select("leaf", "slot", "word")
    )
    enough = (F.col("constants") >= CONSTANT_SHARE * F.col("length")) & (F.col("named") >= LEAST_CONSTANTS)
    general = (
        tokens.join(constants, ["leaf", "slot", "word"])
        .groupBy("leaf", "content", "at")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("constants"),
            F.count_if(F.col("word").rlike(r"\p{L}")).alias("named"),
            F.xxhash64(F.sort_array(F.collect_list(F.struct("slot", "word")))).alias("template"),
        )
        .join(crowded.select("leaf", "content", "at", F.size("fields").alias("length")), ["leaf", "content", "at"])
        .where(enough)
        .select("leaf", "template", "content", "at", "doc_id")
    )
    exact = (
        crowded.withColumns({
            "template": F.xxhash64("fields"),
            "length": F.size("fields"),
            "constants": F.size(F.filter("fields", lambda w: w != VARIABLE)),
            "named": F.size(F.filter("fields", lambda w: (w != VARIABLE) & w.rlike(r"\p{L}"))),
        })
        .where(enough)
        .select("leaf", "template", "content", "at", "doc_id")
    )
    templates = general.union(exact)
    templates = stored(templates)
    discard(leaves, crowded, constants)
    recurring = (
        templates.groupBy("leaf", "template", "content")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("leaf", "template")
        .agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "content")).alias("first"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .select("leaf", "template", F.col("first.content").alias("first"))
    )
    dropped = stored(
        templates.join(recurring, ["leaf", "template"])
        .where(F.col("content") != F.col("first"))
        .groupBy("content")
        .agg(F.collect_set("at").alias("dropped"))
    )
    discard(templates)
    return dropped


def drop_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines gone from ``text``, and ``n_dropped_lines``.

    ``docs`` needs doc_id and text; its other columns pass through.
    """
    docs = docs.drop("n_dropped_lines")
    dropped = boilerplate_lines(docs).alias("b")
    left = F.array_join(
        F.filter(F.split("d.text", "\n"), lambda line, at: ~F.array_contains(F.col("b.dropped"), at)), "\n"
    )
    joined = docs.alias("d").join(dropped, F.xxhash64("d.text") == F.col("b.content"), "left")
    has = F.col("b.dropped").isNotNull()
    return joined.select(
        *[F.when(has, left).otherwise(F.col("d.text")).alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns],
        F.coalesce(F.size("b.dropped"), F.lit(0)).cast("long").alias("n_dropped_lines"),
    )
