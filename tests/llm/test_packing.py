"""Sequences hold one document each, are powers of two long and give every token back once."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from partsledger.llm import packing, queries

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)


def ids_of(text):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 0]


RANKED = packing.encoder_for(open(FILE, encoding="utf-8").read())(open(FILE, encoding="utf-8").read())
PARTS = ["a", "The", " the", "'s", "'", "'ll", "LL", "!!", "9", "2024", "é", "ß", "Жук", "λ", "中文", "😀", "<|endoftext|>", "==", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " " * 1001]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=40).map("".join), st.text(st.characters(max_codepoint=0x450, exclude_categories=["Cs"]), max_size=50)))
def test_encoding_by_ranks_equals_the_library(text):
    assert isinstance(RANKED, packing.RankEncoder)
    assert np.frombuffer(RANKED.text(text), "<u4").tolist() == ids_of(text)[:-1]


def test_binary_lengths():
    assert packing.binary_lengths(1024 * 2 + 5) == [1024, 1024, 4, 1]
    assert packing.binary_lengths(1024) == [1024] and packing.binary_lengths(0) == []
    for n in range(1, 300):
        assert sum(packing.binary_lengths(n, 16)) == n


def test_built_documents(spark):
    texts = [None, "", "one", "word " * 700, "ab" * 90_000, "one", " \n "]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(2, "one", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, task string, start int").repartition(3)
    got = packing.pack_documents(df, FILE, longest=64).collect()
    assert all(len(r.ids) == 4 * r.length and r.length & (r.length - 1) == 0 and r.length <= 64 for r in got)
    by_document = defaultdict(list)
    for r in sorted(got, key=lambda r: r.start):
        by_document[r.doc_id].append(r)
    for i, text in enumerate(texts):
        pieces = by_document[i]
        want = ids_of(text)
        if i == 2:  # the repeated row
            assert len(pieces) == 2 * len(packing.binary_lengths(len(want), 64))
            continue
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(want)}
    assert sorted(r.sequence_id for r in got) == list(range(len(got)))
    assert [r.length for r in sorted(got, key=lambda r: r.sequence_id)] == sorted((r.length for r in got), reverse=True)
    assert packing.pack_documents(df.limit(0), FILE).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_all_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    want = []
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        ids, start = np.array(ids_of(r.text), "<u4"), 0
        for n in packing.binary_lengths(len(ids)):
            want.append((r.doc_id, start, n, crc32(ids[start : start + n].tobytes()), len(ids)))
            start += n
    got = queries.packed_documents(spark, path).collect()
    assert sorted(tuple(r[:5]) for r in got) == sorted(want)
    assert len({r.sequence_id for r in got}) == len(got) and {r.offset for r in got} == {0}
