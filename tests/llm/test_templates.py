"""Boilerplate lines go from all documents but the first; own lines stay."""

from __future__ import annotations

from partsledger.llm.templates import LEAST_DOCUMENTS, drop_boilerplate_lines

SCHEMA = "doc_id long, text string, at int, leaf string"


def prose(i: int) -> str:
    return " ".join(chr(97 + (i * 7 + j * j) % 26) * (1 + (i + j) % 5) + chr(97 + i % 26) + chr(97 + i // 26) for j in range(12))


def test_variable_fields_are_generalised(spark):
    n = LEAST_DOCUMENTS + 5
    rows = [(i, f"{prose(i)}\nPosted on 2024-01-{i % 28 + 1:02d} by {chr(120) + chr(97 + i)} in the main section\n{prose(i + 100)}") for i in range(n)]
    rows += [(900, None), (901, ""), (902, "Posted on"), (903, prose(300) + "\n\n" + prose(301))]
    got = {r.doc_id: r for r in drop_boilerplate_lines(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    assert got[0].text == rows[0][1]
    for i in range(1, n):
        assert got[i].text == f"{prose(i)}\n{prose(i + 100)}" and got[i].n_dropped_lines == 1
    assert {i: got[i].text for i in (900, 901, 902, 903)} == dict(rows[-4:])


def test_copies_and_rare_lines_stay(spark):
    same = [(i, "the same text\nin every copy", 0, "") for i in range(LEAST_DOCUMENTS * 2)]
    rare = [(100 + i, f"{prose(i)}\na rare line that a few share", 0, "") for i in range(LEAST_DOCUMENTS - 1)]
    got = drop_boilerplate_lines(spark.createDataFrame(same + rare + same[:1], SCHEMA)).collect()
    assert len(got) == len(same) + len(rare) + 1 and not any(r.n_dropped_lines for r in got)


def test_empty_table(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def dropped(spark, lines: list[str]) -> int:
    rows = [(i, f"{prose(i)}\n{line}", 0, "") for i, line in enumerate(lines)]
    return sum(r.n_dropped_lines for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect())


def test_a_line_fares_alike_in_small_and_large_tables(spark):
    names, towns = ["Anna", "Bert", "Cora", "Dirk", "Edda", "Finn", "Gwen"], ["Berlin", "Oslo", "Riga", "Turin", "Zagreb"]
    for n in (60, 600):
        assert dropped(spark, [f"Posted by user {names[i % 7]} from {towns[i % 5]} in the main section" for i in range(n)]) == n - 1
    # Several boilerplate lines of one leaf, none of them in a large share of its documents.
    assert dropped(spark, [f"All rights reserved {'abcdef'[i % 6] * 3} {'uvwxyz'[i % 6] * 4} {'ghijkl'[i % 6] * 5}" for i in range(150)]) == 144


def test_lines_of_code_stay(spark):
    code = "import os\nfrom os import path\nif ready:\n    return the usual result\nelse:\n}\ntotal = total plus one\nreturn result"
    rows = [(i, f"{prose(i)}\n{code}", 0, "") for i in range(2 * LEAST_DOCUMENTS)]
    assert all(r.n_dropped_lines == 0 for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect())


def test_very_long_lines(spark):
    long = " ".join(["word", "and", "more"] * 10_000)
    assert dropped(spark, [long] * (LEAST_DOCUMENTS + 1)) == LEAST_DOCUMENTS
