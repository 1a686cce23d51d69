"""Near-duplicate groups of documents and vectors against comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from partsledger.llm import forest, queries
from partsledger.llm.caps import group_vectors
from partsledger.llm.components import connected_components
from partsledger.llm.forest import group_documents, joining_links
from partsledger.llm.store import stored


def groups(ids, linked):
    label = {i: i for i in ids}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        label[b] = a
    return {i: top(i) for i in ids}


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} - {()}


def document_truth(texts, width):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in groups(sets, linked).items()}


def test_all_documents(spark, sf_mid):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.document_groups(spark, sf_mid).collect()}
    assert got == document_truth(texts, 2)


def test_crowd_of_near_copies_and_odd_texts(spark):
    draw = random.Random(4)
    base = [f"w{draw.randrange(10**6)}" for _ in range(150)]
    texts = {1000: None, 1001: "", 1002: "One", 1003: "oNE", 1004: "É", 1005: "é", 1006: " ".join(base)}
    for i in range(700):
        own = list(base)
        own[draw.randrange(150)] = f"x{i}"
        texts[i] = " ".join(own)
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, " ".join(base), "x", 1), (5, texts[5], "x", 1)]
    got = group_documents(spark.createDataFrame(rows, "doc_id long, text string, digest string, id int"), width=5).collect()
    assert len(got) == len(rows)
    own = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert {own[i] for i in range(700)} == {0} == {own[1006]} and own[1003] == 1002
    assert all(own[i] == i for i in (1000, 1001, 1002, 1004, 1005))
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert group_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pair_among_texts_nearly_as_alike(spark):
    base = [f"w{i}" for i in range(150)]
    # Filled-in templates: any two have 129 of 163 shingles in common, just under 80%.
    texts = {i: " ".join(base[:60] + [f"x{i}v{j}" for j in range(13)] + base[73:]) for i in range(300)}
    texts[299] = texts[299].replace("x299v0 ", "x17v0 ")
    got = group_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=5).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 17 if i == 299 else i for i in texts}


def test_texts_nearly_as_alike_take_no_row_per_pair(spark, monkeypatch):
    counts = []

    def counted(df):
        counts.append(stored(df))
        return counts[-1]

    monkeypatch.setattr(forest, "stored", counted)
    monkeypatch.setattr(forest, "discard", lambda *tables: None)
    base = [f"w{i}" for i in range(150)]
    texts = [(i, " ".join(base[:60] + [f"x{i}v{j}" for j in range(13)] + base[73:])) for i in range(300)]
    got = group_documents(spark.createDataFrame(texts, "doc_id long, text string"), width=5).collect()
    assert all(r.kept for r in got)
    # One row per text and tree, and as many again where tasks meet; the texts make 44,850 pairs.
    assert max(t.count() for t in counts) <= 2 * forest.TREES * len(texts)


def test_links_join_what_similar_sets_connect():
    draw = np.random.default_rng(6)
    base = draw.choice(1000, (12, 40), replace=True)
    sets = [np.unique(np.where(draw.random(40) < 0.07, draw.integers(0, 1000, 40), base[i % 12])).astype(np.uint64) for i in range(90)]
    components, asks, asked = np.arange(90) // 2, np.arange(90) % 3 > 0, np.arange(90) % 5 > 0
    similar = [
        (x, y) for x in range(90) for y in range(90)
        if asks[x] and asked[y] and 100 * len(np.intersect1d(sets[x], sets[y])) >= 80 * len(np.union1d(sets[x], sets[y]))
    ]
    own = [(i, i + 1) for i in range(0, 90, 2)]
    links = joining_links(sets, components, asks, asked, 80)
    assert groups(range(90), own + links) == groups(range(90), own + similar) != groups(range(90), own)
    assert set(links) <= set(similar) and len(links) < 45


def test_texts_with_one_partner_in_a_large_group(spark):
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(1500):
        own = list(base)
        own[i % 10 if i >= 6 else 20 + 20 * i] = f"x{i}"
        texts[i] = " ".join(own)
    # Each shares 80% with the one text whose own word is inside its changed words, and 75% with all others.
    for i in range(6):
        texts[2000 + i] = " ".join(base[: 15 + 20 * i] + [f"y{i}v{j}" for j in range(12)] + base[27 + 20 * i :])
    got = group_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=5).collect()
    assert {r.component_id for r in got} == {0}


def test_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((60, 24))
    rows = []
    for i in range(600):
        vector = centres[i % 60] + draw.standard_normal(24) * draw.choice([0.05, 0.2, 0.3])
        rows.append((i, [float(x) for x in vector.astype(np.float32)], None if i % 50 == 7 else int(i % 60 < 30)))
    rows += [(700 + i, rows[0][1], rows[0][2]) for i in range(5)]
    rows += [(800, None, 1), (801, [0.0] * 24, 1), (802, [float("nan")] * 24, 1), (803, [None, *rows[0][1][1:]], 1), (804, [1.0, 2.0], 1), (805, [2.0, 4.0], 1), (806, [], 1), (807, [3.0], 1)]
    usable = {i: (np.array(v), lab) for i, v, lab in rows if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, b in combinations(usable, 2) if usable[a][1] == usable[b][1] and len(usable[a][0]) == len(usable[b][0]) and usable[a][0] @ usable[b][0] >= 0.93 * np.linalg.norm(usable[a][0]) * np.linalg.norm(usable[b][0])]
    label = groups([r[0] for r in rows], linked)
    want = {i: (sum(i in p for p in linked), c, i == c) for i, c in label.items()}
    got = group_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, n int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want and len(linked) > 1000
    assert group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 2), (2, 3), (5, 4)], [(i, i + 1) for i in range(60)] + [(9, 99), (99, 98)]])
def test_components(spark, links):
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups({i for p in links for i in p}, links)
