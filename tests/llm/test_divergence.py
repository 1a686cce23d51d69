"""The audit of sources equals plain counting with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from partsledger.llm import divergence


def brute_force(rows, least_documents=30, top=50):
    """``rows`` of text, lang and source."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least_documents]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources - {s})
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])
            for part, items in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("cells", [divergence.CELLS, 50])
def test_built_texts(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    draw = random.Random(4)
    words = ["Öl", "öl", "Axle", "axle", "brake", "don", "naïve", "中文", "filter", "rare", "pad", "seal"]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 12))) + draw.choice(["", "!", "\x00", " x"]), draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "é", None])) for _ in range(300)]
    rows += [(None, "fr", "a"), ("", "fr", "b"), ("12 _ 3", "en", "empty"), ("alone", "it", "one"), ("pad " * 50_000, "en", "long")] + rows[:20]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    got = divergence.audit_sources(docs, 20, 4).collect()
    want = brute_force(rows, 20, 4)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_all_documents(spark, folder, request):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    got = divergence.audit_sources(docs).collect()
    want = brute_force([tuple(r) for r in docs.select("text", "lang", "source").collect()])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
