"""Quality counts against a plain Python count, and the verdict on built documents."""

from __future__ import annotations

import re

from partsledger.llm import quality, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, text string, kept string, line string"


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    inside = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    failed = n < 50 or 100 * len(inside) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


ODD_TEXTS = [
    None, "", " \t\n", "one", "a b", "a b c", "a b c a b c", "a a a a a", "x y z\nx y z\n\nx y z", "# * $ % & | < > #|",
    "   é́ 😀 b", "w " * 3000, "\x1c \x85 a\x0bb", " ".join(map(str, range(60))),
]


def test_counts_match_plain_python(spark):
    df = spark.createDataFrame([(i, None, t, "x", "y") for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    got = {r.doc_id: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in quality.measure(df).collect()}
    assert got == {i: counts(t) for i, t in enumerate(ODD_TEXTS)}


def test_counts_match_on_all_documents(spark, sf_mid):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    for r in queries.document_quality(spark, sf_mid).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(texts[r.doc_id])


def test_document_filled_by_its_hosts_lines_is_rejected(spark):
    menu = " ".join(f"menu{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    own = {i: " ".join(f"w{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60)) for i in range(20)}
    rows = [(i, "h", f"{menu}\n{own[i]}") for i in range(19)] + [(19, "h", menu + "\nlast one"), (20, "other", menu + "\nlast one"), (20, "other", menu + "\nlast one")]
    rows = [(*r, "clash", "clash") for r in rows]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, r in got.items() if not r.kept] == [19]
    assert got[0].text_kept == f"{menu}\n{own[0]}"  # the first document keeps its line
    assert got[5].text_kept == own[5] and got[5].n_removed_lines == 1
    assert got[20].text_kept == menu + "\nlast one"  # another host


def test_empty_table(spark):
    assert quality.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
