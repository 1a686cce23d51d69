"""Training sequences that hold one document each and need no padding.

A document's tokens are cut into the longest sequence as often as it fits, and
the rest into one piece for each binary digit of its length. Every piece is a
sequence of its own, so attention never crosses documents, and all sequences of
one length form a bucket from which batches are drawn.

Sequences are numbered without gaps, the longest first, so a bucket is a range
of numbers. Each task numbers its own pieces of a length; only the tasks'
counts are added up to place them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsledger.llm.bpe import Encoder, encode_texts, token_bytes
from partsledger.llm.store import stored

# Tokens of the longest sequence, a power of two.
LONGEST = 1024

# How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that every version of Unicode files under the same kind: Latin, Greek and Cyrillic letters, and ASCII.
SETTLED = re.compile(r"[\x20-\x7E\t\n\r\u00C0-\u00FF\u0391-\u03A1\u03B1-\u03C9\u0410-\u044F]*")
# More white space than the split pattern can pass.
LONG_SPACE = re.compile(r"[ \t\n\r]{1000}")


class RankEncoder(Encoder):
    """Encodes texts in settled characters by the ranks of merged tokens, several times as fast; others as usual."""

    def __init__(self, model: str):
        super().__init__(model)
        added = {t["content"]: t["id"] for t in json.loads(model)["added_tokens"]}
        self.added = list(added)
        ranks = {b: i for i, b in enumerate(token_bytes(self.tokenizer)) if i not in added.values()}
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def text(self, text: str) -> bytes:
        if SETTLED.fullmatch(text) and not LONG_SPACE.search(text) and not any(t in text for t in self.added):
            return np.array(self.ranks.encode_ordinary(text), "<u4").tobytes()
        return super().text(text)


def encoder_for(model: str) -> type[Encoder]:
    """RankEncoder for plain byte-level vocabularies whose ids follow the order of merging."""
    parts = json.loads(model)
    vocabulary = parts["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
    before = parts["pre_tokenizer"]
    plain = before["type"] == "ByteLevel" and not before["add_prefix_space"] and before.get("use_regex", True) and not parts["normalizer"]
    return RankEncoder if plain and merged == sorted(merged) else Encoder


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, longest first."""
    rest = tokens % longest
    bits = [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]
    return [longest] * (tokens // longest) + bits


def _cut(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        given: dict[int, int] = {}
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            cuts = [binary_lengths(len(i) // 4, longest) for i in ids]
            pieces = np.array([len(c) for c in cuts], np.int64)
            lengths = np.array([n for c in cuts for n in c], np.int64)
            before = np.concatenate([[0], np.cumsum(lengths)])
            tokens = np.array([len(i) // 4 for i in ids], np.int64)
            numbers = np.empty(len(lengths), np.int64)
            for length in np.unique(lengths).tolist():
                same = lengths == length
                first = given.get(length, 0)
                given[length] = first + int(same.sum())
                numbers[same] = np.arange(first, given[length])
            data = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((before * 4).astype(np.int32)), pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(ids)), pieces))),
                    "start": before[:-1] - np.repeat(np.cumsum(tokens) - tokens, pieces),
                    "length": lengths,
                    "doc_tokens": np.repeat(tokens, pieces),
                    "task": np.full(len(lengths), task, np.int64),
                    "number": numbers,
                    "ids": data,
                }
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end: int = 0, longest: int = LONGEST) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` and ``length`` in its document, ``doc_tokens``, ``ids``, ``sequence_id``.

    Reads ``doc_id`` and ``text`` alone. Token ``end`` closes each document; a
    NULL or empty text is that token only. Repeated rows, and rows that share
    a ``doc_id``, are packed one by one. ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    closing = F.lit(bytearray(end.to_bytes(4, "little")))
    make = encoder_for(Path(tokenizer_file).read_text(encoding="utf-8"))
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_file, make=make).select("doc_id", F.concat("ids", closing).alias("ids"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(encoded.mapInArrow(_cut(longest), f"doc_id {doc_id}, start long, length long, doc_tokens long, task long, number long, ids binary"))

    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("made")))
    buckets = per_task.groupBy("length").agg(F.sum("made").alias("size"))  # a row per power of two
    bucket_start = buckets.select("length", (F.sum("size").over(Window.orderBy(F.desc("length"))) - F.col("size")).alias("bucket_start"))
    earlier = F.sum("made").over(Window.partitionBy("length").orderBy("task")) - F.col("made")
    first = per_task.select("length", "task", earlier.alias("earlier")).join(bucket_start, "length")
    return pieces.join(first.select("length", "task", (F.col("bucket_start") + F.col("earlier")).alias("first")), ["length", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("first") + F.col("number")).alias("sequence_id")
    )
