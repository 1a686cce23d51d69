"""Byte-level BPE encoding and decoding of whole texts, with tokenizers-library files.

Pre-tokens never reach over the place where a space or newline follows a
non-space, so a text is encoded unit by unit between such places, and units
seen before are looked up.

A very long unit (text without spaces, such as encoded data) is cut in halves,
and these again, down to leaves that tasks encode in parallel. Going back up
the tree, a window of tokens around each join is encoded again, and grows until
its outer tokens on both sides are exactly those that the halves had. Texts
with such units are few; the others never leave the task that reads them.

Token ids are binary columns of little-endian unsigned 32-bit integers. A NULL
text is encoded as an empty one. Repeated rows get equal ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partsledger.llm.shingles import CHUNK_BYTES
from partsledger.llm.store import stored

# Characters of a unit that one task encodes at once.
LEAF = 1 << 16
# Tokens on each side of a join that are encoded again at first.
WINDOW = 16
# Units remembered by a task, and their characters.
REMEMBERED = 200_000
REMEMBERED_CHARACTERS = 8_000_000
UNIT = re.compile(r"(?:\s*+\S++)+?(?:(?=[ \n])|\s*+\Z)|\s+\Z")


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token id. Byte-level vocabularies write bytes without a visible character as code points from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]


class Encoder:
    """Encodes texts with one tokenizer, remembering units."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.seen: dict[str, bytes] = {}
        self.characters = 0

    def plain(self, texts: list[str]) -> list[bytes]:
        encode = self.tokenizer.encode
        return [np.array(encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]

    def text(self, text: str) -> bytes:
        units = UNIT.findall(text)
        new = list(set(units).difference(self.seen))
        self.characters += sum(map(len, new))
        if len(self.seen) + len(new) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.seen, new = {}, list(set(units))
            self.characters = sum(map(len, new))
        self.seen.update(zip(new, self.plain(new), strict=True))
        return b"".join(map(self.seen.__getitem__, units))


def join_halves(left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray], sizes: np.ndarray, encode: Callable[[str], np.ndarray]) -> tuple[bytes, np.ndarray]:
    """Text and ids of two neighbouring pieces of text as one, given the byte length of each token."""
    (a, x), (b, y) = left, right
    before, after = len(a) - np.concatenate([[0], np.cumsum(sizes[x[::-1]])]), np.concatenate([[0], np.cumsum(sizes[y])])

    def at_character(text: bytes, at: int) -> bool:
        return at >= len(text) or text[at] & 0xC0 != 0x80

    width = WINDOW
    while width < len(x) or width < len(y):
        i, j = min(width, len(x)), min(width, len(y))
        while not at_character(a, before[i]):
            i += 1
        while not at_character(b, after[j]):
            j += 1
        middle = encode((a[before[i] :] + b[: after[j]]).decode())
        same = width // 2
        starts = i == len(x) or np.array_equal(middle[:same], x[len(x) - i :][:same])
        ends = j == len(y) or np.array_equal(middle[-same:], y[:j][-same:])
        if starts and ends:
            return a + b, np.concatenate([x[: len(x) - i], middle, y[j:]])
        width *= 2
    return a + b, encode((a + b).decode())


def _halves(text: str, leaf: int) -> list[str]:
    if len(text) <= leaf:
        return [text]
    return _halves(text[: len(text) // 2], leaf) + _halves(text[len(text) // 2 :], leaf)


def _joined(leaves: list[tuple[bytes, np.ndarray]], total: int, leaf: int, sizes: np.ndarray, encode: Callable[[str], np.ndarray]) -> tuple[bytes, np.ndarray]:
    """Join leaves up the same tree by which ``_halves`` cut ``total`` characters; takes them from the list's front."""
    if total <= leaf:
        return leaves.pop(0)
    left = _joined(leaves, total // 2, leaf, sizes, encode)
    return join_halves(left, _joined(leaves, total - total // 2, leaf, sizes, encode), sizes, encode)


def _encode(model: str, make: Callable[[str], Encoder] = Encoder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add ``ids``, in batches of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make(model)
        for batch in batches:
            start, size, ids = 0, 0, []
            for i, text in enumerate(batch.column("text")):
                ids.append(encoder.text(text.as_py() or ""))
                size += len(ids[-1])
                if size > CHUNK_BYTES or i == batch.num_rows - 1:
                    part = batch.slice(start, i + 1 - start).drop_columns(["text"])
                    yield part.append_column("ids", pa.array(ids, pa.binary()))
                    start, size, ids = i + 1, 0, []

    return run


def _units(text: str, leaf: int) -> Iterator[tuple[str, bool]]:
    """Each long unit on its own, and the text between them in parts of about a leaf."""
    short, size = [], 0
    for unit in UNIT.findall(text):
        long = len(unit) > leaf
        if short and (long or size > leaf):
            yield "".join(short), False
            short, size = [], 0
        if long:
            yield unit, True
        else:
            short.append(unit)
            size += len(unit)
    if short:
        yield "".join(short), False


def _cut(leaf: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The leaves of each text in order; ``total`` is the length of the long unit that a leaf belongs to, else 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                number = 0
                for unit, long in _units(text, leaf):
                    for piece in _halves(unit, leaf) if long else [unit]:
                        yield pa.RecordBatch.from_pylist([{"key": key, "leaf": number, "total": len(unit) * long, "text": piece}], LEAVES)
                        number += 1

    return run


LEAVES = pa.schema([("key", pa.string()), ("leaf", pa.int32()), ("total", pa.int64()), ("text", pa.string())])


def _join_leaves(model: str, leaf: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        encoder = Encoder(model)
        sizes = np.array([len(b) for b in token_bytes(encoder.tokenizer)])
        group = group.sort_by("leaf")
        totals = group.column("total").to_pylist()
        waiting = [(t.encode(), np.frombuffer(i, "<u4")) for t, i in zip(group.column("text").to_pylist(), group.column("ids").to_pylist(), strict=True)]
        ids = []
        while waiting:
            total = totals[-len(waiting)]
            ids.append(_joined(waiting, total, leaf, sizes, lambda t: np.frombuffer(encoder.plain([t])[0], "<u4"))[1])
        return pa.table({"key": group.column("key")[:1], "ids": pa.array([np.concatenate(ids).astype("<u4").tobytes()], pa.binary())})

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, leaf: int = LEAF, make: Callable[[str], Encoder] = Encoder) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``; its other columns pass through. Tasks encode with what ``make`` returns."""
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    docs = docs.drop("ids")
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "ids binary"])
    unsplit: Column = (F.coalesce(F.char_length("text"), F.lit(0)) > leaf) & F.col("text").rlike(rf"[^ \n]{{{min(leaf, 1 << 16)}}}")
    plain = docs.where(~F.coalesce(unsplit, F.lit(False))).mapInArrow(_encode(model, make), schema)
    long = docs.where(unsplit)
    texts = long.select(F.sha2("text", 256).alias("key"), "text").dropDuplicates(["key"])
    leaves = stored(texts.mapInArrow(_cut(leaf), "key string, leaf int, total long, text string"))
    if leaves.isEmpty():
        return plain
    encoded = stored(
        leaves.repartition("key", "leaf").withColumn("piece", F.col("text")).mapInArrow(_encode(model), "key string, leaf int, total long, piece string, ids binary")
    ).withColumnRenamed("piece", "text")
    joined = encoded.groupBy("key").applyInArrow(_join_leaves(model, leaf), "key string, ids binary").alias("j")
    back = long.alias("d").join(joined, F.sha2("d.text", 256) == F.col("j.key"))
    return plain.union(back.select(*[F.col(f"d.`{f.name}`") for f in others], "j.ids"))


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``, special tokens included. NULL ids give an empty text."""
    model = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = token_bytes(Tokenizer.from_str(model))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [b"".join(map(written.__getitem__, np.frombuffer(i or b"", "<u4").tolist())).decode("utf-8", "replace") for i in part.column("ids").to_pylist()]
                yield part.drop_columns(["ids"]).append_column("text", pa.array(texts, pa.string()))

    encoded = encoded.drop("text")
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields if f.name != "ids"]
    return encoded.mapInArrow(run, ", ".join([*others, "text string"]))
