"""Encoding equals the tokenizers library's, also where long text is cut and joined again."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from partsledger.llm import bpe, queries

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)
ENCODER = bpe.Encoder(open(FILE, encoding="utf-8").read())
SIZES = np.array([len(b) for b in bpe.token_bytes(LIBRARY)])


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


TEXT = st.text(st.one_of(st.sampled_from(list("aAbé ß'std<|>endofx\n\t 1290!?.  \x1c\x85😀中")), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=800, deadline=None)
@given(TEXT)
def test_units_give_the_same_ids(text):
    assert np.frombuffer(ENCODER.text(text), "<u4").tolist() == library_ids(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "the", "'s", "'", "''", "!!", "9", "2024", "é", "中文", "😀", "<|endoftext|>", "==", "x'll", "QmFz", "\x1c"]), min_size=1, max_size=150), st.integers(4, 40))
def test_joined_leaves_give_the_same_ids(parts, leaf):
    text = "".join(parts)
    encode = lambda t: np.frombuffer(ENCODER.plain([t])[0], "<u4")
    leaves = [(p.encode(), encode(p)) for p in bpe._halves(text, leaf)]
    assert bpe._joined(leaves, len(text), leaf, SIZES, encode)[1].tolist() == library_ids(text) and not leaves


def test_long_and_odd_texts(spark):
    draw = random.Random(5)
    blob = "".join(draw.choice("abcXYZ0123+/=é") for _ in range(5000))
    texts = [None, "", " ", "plain words", f"before {blob} after  it", blob, blob, "中" * 900, "a <|endoftext|> b", " \n\n x"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(4, texts[4], "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, leaf int")
    encoded = bpe.encode_texts(df, FILE, leaf=100)
    got = encoded.collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == library_ids(texts[r.doc_id]), r.doc_id
    assert {(r.doc_id, r.text) for r in bpe.decode_ids(encoded, FILE).collect()} == {(i, t or "") for i, t in enumerate(texts)}
    assert bpe.encode_texts(df.limit(0), FILE).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_digests_of_all_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    want = []
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        ids = library_ids(r.text)
        text = LIBRARY.decode(ids, skip_special_tokens=False)
        want.append((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in queries.encoded_documents(spark, path).collect())
