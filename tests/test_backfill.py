"""Backfill logs: the report and the state in which runs leave each file."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from partsledger.operators import backfill as B
from partsledger.plans import ingest


def event(message, **fields):
    return {"message": message} | fields


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_report_equals_a_plain_reading(spark, folder, request):
    root = request.getfixturevalue(folder)
    runs = defaultdict(dict)
    for r in spark.read.parquet(f"{root}/backfill_logs.parquet").collect():
        runs[r.log_id][r.line_no] = r.line
    want = {}
    for run, lines in runs.items():
        place = "(none)"
        errors = {}
        want |= {(run, "counter", c, None): 0 for c in B.COUNTERS}
        for _, line in sorted(lines.items()):
            e = json.loads(line) if (line or "").startswith("{") else {}
            place = e.get("folder") or place
            if e.get("message") == "Invalid file name":
                key = (run, "invalid name", place, e["file"])
                want[key] = want.get(key, 0) + 1
            elif e.get("message") == "File failed":
                errors.setdefault(e["file"], []).append(e.get("error"))
            elif e.get("message") == "Progress":
                want |= {(run, "counter", c, None): e[c] for c in B.COUNTERS if c in e}
        want |= {(run, "failure", f, es[-1]): len(es) for f, es in errors.items()}
    got = ingest.backfill_report(spark, root).collect()
    assert {tuple(r[:4]): r.value for r in got} == want and len(got) == len(want)


def test_only_pending_files_resume(spark, sf_mid):
    got = ingest.backfill_status(spark, sf_mid).collect()
    assert {r.state for r in got if r.resume} == {"pending"} and len({r.filename for r in got}) == len(got)
    landed = spark.read.parquet(f"{sf_mid}/landed_files.parquet").where("channel = 'archive'")
    assert {r.file_id for r in got if r.file_id} == {r.file_id for r in landed.collect()}
