"""The fact's worked cases: exposure, drift share, verdicts, emissions and metadata.

Range 2..8 (product P1); the leg runs from minute 0 to 60; readings at
minutes 0, 15, 30 and 45 unless stated.  A logger ``DX`` is made to drift
by three other legs where it reads 5 degrees above the midpoint.
"""

from __future__ import annotations

import pytest

from coldtrace import jobs
from tests.builders import leg, reading, shipment, write_raw

STD = [0, 15, 30, 45]


def _drifted_logger_legs():
    ships, legs, reads = [], [], []
    for i in range(3):
        sid, lid = f"SX{i}", f"LX{i}"
        ships.append(shipment(sid))
        legs.append(leg(lid, sid, device="DX", end=60))
        reads.append(reading(f"x{i}", lid, "DX", t_seconds=0, value=10.0))
    return ships, legs, reads


def _fact_for(spark, tmp_path, points, product="P1", with_leg=True, carrier="C1"):
    ships, legs, reads = _drifted_logger_legs()
    ships.append(shipment("S1", product=product, carrier=carrier))
    if with_leg:
        legs.append(leg("L1", "S1", end=60))
    for i, (minute, value, device) in enumerate(points):
        reads.append(reading(f"r{i}", "L1", device, t_seconds=minute * 60, value=value))
    d = write_raw(spark, str(tmp_path), shipments=ships, shipment_legs=legs, sensor_readings=reads)
    return d, {r.leg_id: r for r in jobs.leg_conditions(spark, d).collect()}["L1"]


CASES = [
    ([(m, v, "D1") for m, v in zip(STD, [2, 8, 2, 8])], 0, 0.0, 0.0, False),
    ([(m, v, "D1") for m, v in zip(STD, [5, 9, 10, 5])], 30, 2.0, 0.0, False),
    ([(m, v, "D1") for m, v in zip(STD, [5, 9, 10, 9])], 45, 2.0, 0.0, True),
    ([(0, 9, "D1"), (45, 5, "D1")], 45, 1.0, 0.0, True),
    ([(0, 5, "D1"), (59.5, 9, "D1")], 0, 1.0, 0.0, False),
    ([(0, 5, "D1"), (65, -1, "D1")], 0, 3.0, 0.0, False),
    ([(0, 9, "D1"), (15, 12, "DX"), (30, 9, "D1"), (45, 5, "D1")], 30, 1.0, 0.25, False),
    ([(m, 9, "DX") for m in STD], 0, None, 1.0, None),
    ([(0, None, "D1")], 0, 0.0, 0.0, False),
]


@pytest.mark.parametrize("points,minutes,worst,share,verdict", CASES)
def test_worked_cases(spark, tmp_path, points, minutes, worst, share, verdict):
    _, row = _fact_for(spark, tmp_path, points)
    assert row.minutes_out_of_range == minutes
    assert row.max_temp_deviation_c == worst
    assert row.pct_readings_drift_flagged == share
    assert row.spoilage_risk_flag is verdict
    assert row.has_drift_affected_readings is (share > 0)


def test_leg_without_readings_is_kept_and_unscoreable(spark, tmp_path):
    _, row = _fact_for(spark, tmp_path, [])
    assert (row.minutes_out_of_range, row.max_temp_deviation_c, row.pct_readings_drift_flagged,
            row.spoilage_risk_flag, row.has_drift_affected_readings) == (None, None, None, None, False)


@pytest.mark.parametrize("product,missing", [(None, True), ("P99", False)])
def test_range_less_leg_scores_false_and_variant_makes_it_unscoreable(spark, tmp_path, product,
                                                                       missing):
    d, row = _fact_for(spark, tmp_path, [(m, 20, "D1") for m in STD], product=product)
    assert (row.minutes_out_of_range, row.max_temp_deviation_c, row.spoilage_risk_flag) == (0, None, False)
    assert row.has_missing_metadata is missing
    assert row.product_id == ("UNKNOWN" if product is None else product)
    variant = {r.leg_id: r for r in jobs.spoilage_risk_unknown_unscoreable(spark, d).collect()}
    assert variant["L1"].spoilage_risk_flag is None
    base = {r.leg_id: r.spoilage_risk_flag for r in jobs.spoilage_risk(spark, d).collect()}
    assert all(base[k] is True for k, v in variant.items() if v.spoilage_risk_flag is True)


def test_threshold_is_strict_and_monotone(spark, tmp_path):
    d, row = _fact_for(spark, tmp_path, [(m, v, "D1") for m, v in zip(STD, [5, 9, 10, 5])])
    assert row.minutes_out_of_range == 30 and row.spoilage_risk_flag is False
    sweep = {r.threshold_minutes: r for r in jobs.risk_threshold_sweep(spark, d).collect()}
    at_risk = [sweep[t].at_risk_legs for t in sorted(sweep)]
    assert at_risk == sorted(at_risk, reverse=True)
    assert sweep[15].at_risk_legs >= 1 and sweep[30].at_risk_legs == 0


def test_emissions_use_leg_distance_and_carrier_factor(spark, tmp_path):
    d, row = _fact_for(spark, tmp_path, [(0, 5, "D1")])
    assert row.estimated_emissions_kg == pytest.approx(90.0)
    _, row2 = _fact_for(spark, tmp_path, [(0, 5, "D1")], carrier="C9")
    assert row2.estimated_emissions_kg is None


def test_orphan_legs_and_readings_are_dropped(spark, tmp_path):
    ships = [shipment("S1")]
    legs = [leg("L1", "S1"), leg("L2", "S-missing")]
    reads = [reading("a", "L1"), reading("b", "L-missing")]
    d = write_raw(spark, str(tmp_path), shipments=ships, shipment_legs=legs, sensor_readings=reads)
    assert [r.leg_id for r in jobs.leg_conditions(spark, d).collect()] == ["L1"]
    assert {r.reading_id for r in jobs.reading_intervals(spark, d).collect()} == {"a"}
    assert jobs.check_missing_metadata(spark, d).count() == 0
    assert jobs.check_drift_unscoreable(spark, d).count() == 0


def test_fact_has_one_row_per_leg_and_matches_step_by_step_exposure(spark, sf001):
    from coldtrace.layers import Layers

    lay = Layers(spark, sf001)
    fact = lay.leg_conditions
    assert fact.count() == fact.select("leg_id").distinct().count() == lay.leg_metadata.count()
    fused = {r.leg_id: (r.minutes_out_of_range, r.max_temp_deviation_c) for r in fact.collect()}
    stepwise = {r.leg_id: (r.minutes_out_of_range, r.max_temp_deviation_c)
                for r in lay.exposure_stepwise.collect()}
    assert sorted(map(tuple, lay.exposure.collect())) == sorted(map(tuple, lay.exposure_stepwise.collect()))
    for leg_id, values in stepwise.items():
        assert fused[leg_id] == values
