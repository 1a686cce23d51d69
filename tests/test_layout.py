"""Header matching, header rows and price columns equal a plain reading of the files' first rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from partsledger.operators import layout as L
from partsledger.plans import files


def norm(text, keep=""):
    return re.sub(f"[^A-Z0-9{keep}]", "", text.upper())


def matched_fields(cell, variants, brands, codes):
    """The best kind, lowest rule number and currency for each field that a cell names."""
    key, found = norm(cell), {}
    excluded = defaultdict(list)
    for v in variants:
        if v.kind == "exclusion":
            excluded[v.field].append(norm(v.pattern))
    for v in variants:
        currency, hit = None, False
        if v.kind == "exact":
            hit = key == norm(v.pattern)
        elif v.kind == "template" and "<BRAND>" in v.pattern:
            hit = any(key == norm(v.pattern.replace("<BRAND>", b)) for b in brands)
        elif v.kind == "template":
            currency = next((c for c in codes if key == norm(v.pattern.replace("<CURRENCY_CODE>", c))), None)
            hit = currency is not None
        elif v.kind == "wildcard":
            pattern = ".*".join(map(re.escape, norm(v.pattern, "%").split("%")))
            hit = re.fullmatch(pattern, key) and not any(e in key for e in excluded[v.field])
        if hit and key:
            found.setdefault(v.field, []).append((("exact", "template", "wildcard").index(v.kind), v.ord, v.kind, currency))
    return {f: (*min(hits, key=lambda h: h[:2])[2:0:-1], next((h[3] for h in sorted(hits, key=lambda h: h[1]) if h[3]), None)) for f, hits in found.items()}


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_headers_equal_a_plain_reading(spark, folder, request):
    root = request.getfixturevalue(folder)
    lay = files._layout(spark, root)
    variants = sorted(lay["variants"].collect(), key=lambda v: v.ord)
    brands, codes = [r.brand for r in lay["brands"].collect()], [r.code for r in lay["currencies"].collect()]
    required = {v.field for v in variants if v.required}
    rows = defaultdict(dict)
    for r in lay["raw"].where("row_idx < 150").collect():
        rows[r.file_id][r.row_idx] = r.cells
    known, matches, headers = {}, {}, {}
    for file_id, lines in rows.items():
        for i, cells in lines.items():
            for j, cell in enumerate(cells):
                if cell:
                    known.setdefault(cell, matched_fields(cell, variants, brands, codes))
                    matches |= {(file_id, i, j, field): hit for field, hit in known[cell].items()}
        candidates = sorted(i for i, cells in lines.items() if any(cells))[:50]
        fields = {i: {f for cell in lines[i] if cell for f in known[cell]} for i in candidates}
        headers[file_id] = next(((i, sorted(fields[i])) for i in candidates if fields[i] >= required), (None, []))
    got = {(r.file_id, r.row_idx, r.col_idx, r.field): (r.kind, r.ord, r.currency) for r in lay["matches"].collect()}
    assert got == matches and len({f for *_, f in got}) > 2
    assert {r.file_id: (r.header_row, r.matched_fields) for r in lay["headers"].collect() if r.file_id in rows} == headers
    assert sum(h[0] is not None for h in headers.values()) > 3

    best = {r.file_id: (r.price_col, r.rivals) for r in lay["prices"].collect()}
    for file_id, (row, _) in headers.items():
        rivals = [j for f, i, j, field in matches if (f, i, field) == (file_id, row, "price")]
        assert (file_id in best) == bool(rivals)
        if rivals:
            assert best[file_id][0] in rivals and best[file_id][1] == len(rivals)
            assert len(rivals) > 1 or best[file_id][0] == rivals[0]


def test_a_filled_wildcard_column_beats_an_exact_one(spark):
    raw = [("f", 0, ["Part", "Price", "Net price"]), *[("f", i, ["p", "on request", c]) for i, c in enumerate(["Rs. 1,50", "€2", "1.234,5", "", "3e2"], 1)]]
    rows = spark.createDataFrame(raw, "file_id string, row_idx int, cells array<string>")
    matches = spark.createDataFrame([("f", 0, 0, "part_number", 1), ("f", 0, 1, "price", 2), ("f", 0, 2, "price", 9)], "file_id string, row_idx int, col_idx int, field string, ord int")
    headers = spark.createDataFrame([("f", 0), ("none", None)], "file_id string, header_row int")
    assert [tuple(r) for r in L.choose_price_column(rows, matches, headers).collect()] == [("f", 2, 4, 2)]


def test_failed_layouts_show_their_best_candidate(spark):
    # The row that matches most lies beyond the fiftieth filled one, so it could not have been the header.
    raw = [("f", i, ["x"]) for i in range(60)]
    rows = spark.createDataFrame(raw, "file_id string, row_idx int, cells array<string>")
    hits = [("f", 3, 0, "price", "exact"), ("f", 55, 0, "price", "exact"), ("f", 55, 1, "description", "exact")]
    matches = spark.createDataFrame(hits, "file_id string, row_idx int, col_idx int, field string, kind string")
    headers = spark.createDataFrame([("f", None)], "file_id string, header_row int")
    prices = spark.createDataFrame([], "file_id string, price_col int")
    variants = spark.createDataFrame([("price", True), ("part_number", True)], "field string, required boolean")
    [got] = L.layout_diagnostics(rows, matches, headers, prices, variants).collect()
    assert (got.failed, got.best_row, got.matched, got.missing, got.samples) == (True, 3, ["price"], ["part_number"], [["x"], ["x"]])
