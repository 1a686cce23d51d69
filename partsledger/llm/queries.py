"""The text operators applied to a folder of tables: each function takes ``(spark, folder)``."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm import bpe, caps, divergence, forest, markov, mixing, packing, pseudonyms, quality, templates, warc
from partsledger.llm.store import stored
from partsledger.session import checkpoint_dir
from partsledger.sources.tables import read_table


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    The secret comes from the environment variable PSEUDONYM_KEY. Without it a
    run draws its own, so pseudonyms agree within the run only.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return templates.drop_boilerplate_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", mixing.text_size(F.col("text")).alias("size")))
    mixed = mixing.copies(sized, mixing.mix_plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and the verdict on every document."""
    judged = quality.judge_documents(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_lines"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles."""
    return forest.group_documents(read_table(spark, folder, "documents"), width=2, percent=80)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate links and group of every embedding."""
    return caps.group_vectors(read_table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    The environment variable TOKENIZER_DIR names the folder of tokenizer files.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    digests = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(digests, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives: size and digest of its payload, and what it revisits."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, folder, "pages"), path)
    digests = stored(
        warc.read_archives(spark, path).select(
            "record_id", "kind", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest")
        )
    )

    def page(column: str) -> Column:
        return F.try_element_at(F.split(column, ":"), F.lit(3)).try_cast("long")

    # Only responses that are revisited: a handful of rows per payload, however many pages revisit it.
    responses = digests.where("kind = 'response'").select(F.col("record_id").alias("refers_to"), F.col("bytes").alias("full"), F.col("digest").alias("same")).distinct()
    return digests.join(responses, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.coalesce("bytes", "full").alias("payload_bytes"), F.coalesce("digest", "same").alias("payload_digest"),
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under word counts and under the trained model."""
    return markov.score_documents(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with its place in the training sequences and a checksum of its tokens.

    The environment variable TOKENIZER_DIR names the folder of tokenizer files.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each favours."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))
