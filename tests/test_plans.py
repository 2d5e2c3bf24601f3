"""Plan properties: no Python evaluation, partitioned windows, and few reading exchanges."""

from __future__ import annotations

import re

import pytest

from coldtrace import jobs
from coldtrace.layers import Layers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "leg_conditions", "dedup_readings", "device_drift", "flag_drifted_readings",
    "reading_intervals", "leg_exposure", "sequence_events", "dim_date", "check_rapid_fire",
    "risk_by_route_carrier", "exposure_by_product", "risk_trend", "break_threshold_fit",
    "device_failure_trend", "leg_reading_gaps", "late_delivery_events", "quality_summary",
])
def test_no_python_evaluation_and_partitioned_reading_windows(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        if "reading_ts" in spec or "event_ts" in spec:
            # every window over readings or events is partitioned by leg, logger or shipment
            assert re.match(r"(leg_id|device_id|shipment_id)#", spec.strip()), spec


def test_dedup_moves_readings_once(spark, sf01):
    plan = _plan(Layers(spark, sf01).deduped)
    assert len(re.findall(r"Exchange (?!SinglePartition)", plan)) == 1, plan
    assert "Exchange hashpartitioning(leg_id" in plan


def test_dimension_sides_are_broadcast(spark, sf001):
    plan = _plan(jobs.leg_conditions(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
