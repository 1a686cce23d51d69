"""From raw documents to token ids: the text operators in order, each on all that the one before kept.

A stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` writes each stage's result to the
shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm import bpe, forest, mixing, quality, templates
from partsledger.llm.store import stored
from partsledger.sources.tables import read_table


def _with_text(docs: DataFrame, judged: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``judged``, with another text and its length."""
    changed = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return judged.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    return _with_text(docs, quality.judge_documents(docs).where("kept"), "text_kept")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines; one that consisted of nothing else goes."""
    left = templates.drop_boilerplate_lines(docs).where((F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_text(docs, left, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles. Rows without doc_id stay."""
    groups = forest.group_documents(docs, width=5, percent=80)
    dropped = stored(groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("NOT kept OR rows > 1"))
    gone = docs.join(dropped.where("NOT kept"), "doc_id", "left_anti")
    repeated = dropped.where("kept").select("doc_id")
    once = gone.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return gone.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many copies of each document as its source's weight asks for."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    digests = docs.select("doc_id", "source", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    encoded = bpe.encode_texts(digests, tokenizer).withColumn("tokens", F.col("ids"))
    decoded = bpe.decode_ids(encoded, tokenizer)
    return decoded.select("doc_id", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.col("tokens").alias("ids"), (F.sha2("text", 256) == F.col("digest")).alias("round_trip"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
