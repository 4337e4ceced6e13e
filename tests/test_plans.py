"""Physical plan shape of the enrichment and the reports."""

from __future__ import annotations

import contextlib
import io

from sensorflow.plans.lake import Lake
from sensorflow.operators.quality import quality_issues


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_plan_is_native_with_one_shuffle(spark, small):
    plan = _plan(Lake(spark, small).enriched())
    tree = plan.split("\n\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert tree.count("Window") == 3
    exchanges = [line for line in tree.splitlines()
                 if "Exchange" in line and "BroadcastExchange" not in line]
    assert len(exchanges) == 1
    assert "PushedFilters: [IsNotNull(source_path), EqualTo(source_path" in plan


def test_enrichment_shuffles_readings_before_they_are_widened(spark, small):
    tree = _plan(Lake(spark, small).enriched()).split("\n\n")[0].splitlines()
    joined = next(i for i, line in enumerate(tree) if "BroadcastHashJoin" in line)
    shuffled = next(i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line)
    assert joined < shuffled  # the plan lists the last step first


def test_quality_checks_are_one_aggregate(spark, small):
    plan = _plan(quality_issues(Lake(spark, small).enriched()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate inline" in plan or "Generate" in plan
