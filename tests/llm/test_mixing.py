"""Source targets against step-by-step sharing, and copies against the targets."""

from __future__ import annotations

import random

import pytest

from partsledger.llm import mixing, queries


def shared_out(sizes: dict) -> dict:
    """Targets by repeated sharing: cap at three times the size, share the excess again by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in order)
        for s in order:
            if target[s] >= 3 * sizes[s]:
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


def check(rows, tolerance):
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = shared_out(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= tolerance * max(want[s], 1), (s, taken[s], want[s])


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd"])
def test_mix_meets_targets(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = queries.source_mix(spark, path).collect()
    check(rows, 0.1 if folder != "sf_mid" else 0.02)
    assert sorted(map(repr, rows)) == sorted(map(repr, queries.source_mix(spark, path).collect()))


def test_capped_sources_and_odd_rows(spark):
    draw = random.Random(3)
    rows = [(i, f"s{i % 7}", draw.choice([1, 3, 10, 400])) for i in range(3000)] + [(9000 + i, "tiny", 2) for i in range(5)]
    rows += [(None, None, 30), (None, None, 30), (7, None, 0), (8, "empty", 0), (8, "empty", 0), (9, "\U0001f600", 500), (9, "\U0001f600", 500)]
    sized = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, size long, rate string")
    got = mixing.copies(sized, mixing.mix_plan(sized)).selectExpr("*", "copies * size AS taken").collect()
    assert len(got) == len(rows)
    big = [r for r in got if r.source and r.source.startswith("s")]
    check([r for r in got], 1.0)
    for s in {r.source for r in big}:
        own = [r for r in big if r.source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].source_size


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
