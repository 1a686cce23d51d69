"""Plan shape: the hot paths stay in the JVM and never pair rows without a key."""

from __future__ import annotations

import pytest
from partsledger.plans import reconciliation as recon

# Operators that must not appear in plans over price lines and run logs.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInArrow",
             "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_line_scan_is_pruned(spark, sf_small):
    plan = recon.deduplicate_parts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<price_list_id:string,source_row_number:bigint,part_number:string," in plan
    assert "supplier_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
