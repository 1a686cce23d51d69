"""Spelling variants equal those found by comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from partsledger.llm import variants

SCHEMA = "doc_id long, text string, word string, n int"


def is_near(a: str, b: str) -> bool:
    """Whether one replaced, inserted or deleted character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, least_length, least_count, ratio=2):
    counts = Counter()
    for text in texts:
        runs = re.findall(r"[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for run in runs)
    n = {w: c for w, c in counts.items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, root(w), n[w], len(near[w]), form.get(w), n.get(form.get(w))) for w in n}


def test_equals_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "  \n 12 ;", "Straße STRASSE straßE Àbc àbc", "x" * 3000 + " " + "x" * 3001]
    for _ in range(60):
        # Few letters make many neighbours, runs of one letter and ties.
        texts.append(" ".join("".join(draw.choice("abAé") for _ in range(draw.randint(1, 7))) for _ in range(60)))
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    rows += rows[:8]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least_length, least_count in ((1, 1), (3, 2), (5, 3)):
        got = variants.group_spellings(docs, least_length, least_count).select("word", "root", "n", "n_near", "form", "form_n").collect()
        want = brute_force([r[1] for r in rows], least_length, least_count)
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_chains_of_forms_and_empty_table(spark):
    # aaaaa < aaaab < ... each twice as frequent as the one before, two letters apart from the one after next.
    words = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    text = " ".join(w for i, w in enumerate(words) for _ in range(3 << i))
    got = {r.word: r.root for r in variants.group_spellings(spark.createDataFrame([(1, text, "", 0)], SCHEMA)).collect()}
    assert got == dict.fromkeys(words, "bbbbb")
    assert variants.group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
