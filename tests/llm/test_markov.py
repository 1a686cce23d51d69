"""Base scores by plain counting, exact likelihood by summing over all state paths, and held-out gain."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from partsledger.llm import markov, queries


def test_forward_recursion_sums_all_paths():
    draw = np.random.default_rng(2)
    model = markov.Model.first(draw.integers(1, 50, 9).astype(float))
    texts = [np.array(t, np.uint16) for t in ([3, 1, 0], [0], [5, 0])]
    want = [
        math.log10(sum(
            model.start[path[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(path)) * math.prod(model.emits[s, k] for s, k in zip(t, path, strict=True))
            for path in itertools.product(range(markov.STATES), repeat=len(t))
        ))
        for t in texts
    ]
    assert model.log10_likelihood(texts).tolist() == pytest.approx(want)


def test_training_never_lowers_likelihood():
    draw = np.random.default_rng(5)
    texts = [np.append(draw.integers(2, 9, n) + 7 * (i % 2), 0).astype(np.uint16) for i, n in enumerate(draw.integers(1, 60, 80))]
    texts.sort(key=len, reverse=True)
    table, lengths = np.zeros((80, len(texts[0])), np.uint16), np.array(list(map(len, texts)))
    for i, t in enumerate(texts):
        table[i, : len(t)] = t
    counts = np.bincount(np.concatenate(texts), minlength=17).astype(float)
    model, scores = markov.Model.first(counts), []
    for _ in range(8):
        scores.append(model.log10_likelihood(texts).sum())
        starts, moves, emits = model.expected_counts(table, lengths)
        assert starts.sum() == pytest.approx(80) and moves.sum() == pytest.approx(lengths.sum() - 80) and emits.sum(axis=1) == pytest.approx(counts)
        model = markov.Model(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    assert all(b >= a - 1e-6 for a, b in itertools.pairwise(scores)) and scores[-1] > scores[0] + 10


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_scores_of_all_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = [(r.doc_id, [*(r.text or "").encode().lower().split(), None]) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    out = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in docs}
    counts = Counter(t for i, ts in docs if not out[i] for t in ts)
    total = sum(counts.values())
    below = math.log10(total + 0.5 * (len(counts) + 1))
    want = sorted((str(i), out[i], len(ts), sum(counts[t] > 0 for t in ts), total, sum(math.log10(counts[t] + 0.5) - below for t in ts)) for i, ts in docs)
    rows = queries.document_scores(spark, path).collect()
    got = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want])
    held = [r for r in rows if r.held_out]
    assert all(r.score < 0 for r in rows)
    if folder == "sf_mid":
        assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_no_training_texts(spark):
    schema = "doc_id long, text string, row string"
    assert markov.score_documents(spark.createDataFrame([], schema)).count() == 0
    only = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    row = markov.score_documents(spark.createDataFrame([(only, "a b", "x")], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
