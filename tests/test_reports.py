"""Reports without exact reference SQL, tested against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from coldtrace import jobs
from coldtrace.functions.timecols import utc_date
from coldtrace.layers import Layers
from coldtrace.operators import reports
from coldtrace.plans import run_summary
from tests.builders import at, event, leg, reading, shipment, write_raw


def test_daily_run_summary_equals_two_full_builds(spark, tmp_path, sf01):
    lay = Layers(spark, sf01)
    got = run_summary.daily_run_summary(spark, lay, os.path.join(str(tmp_path), "run"))
    day = lay.raw.sensor_readings.agg(F.max(utc_date("ingested_at"))).first()[0]
    before = Layers(spark, sf01, lay.raw.with_tables(
        sensor_readings=lay.raw.sensor_readings.filter(utc_date("ingested_at") < F.lit(day)),
        shipment_events=lay.raw.shipment_events.filter(utc_date("ingested_at") < F.lit(day)),
    )).leg_conditions.collect()
    after = lay.leg_conditions.collect()
    prev = {r.leg_id: r.spoilage_risk_flag for r in before}
    want = sorted(r.leg_id for r in after if r.spoilage_risk_flag and prev.get(r.leg_id) is not True)
    assert sorted(r.leg_id for r in got.collect()) == want
    counts = spark.read.parquet(os.path.join(str(tmp_path), "run", "run_record", "row_counts"))
    assert counts.count() == 17
    checks = spark.read.parquet(os.path.join(str(tmp_path), "run", "run_record", "checks"))
    assert checks.count() == 69


def test_daily_run_summary_reports_only_the_leg_pushed_over_by_the_last_day(spark, tmp_path):
    # one logger a leg, so that none counts as drifted
    reads = [reading("a", "L1", "D1", t_seconds=0, value=5.0), reading("b", "L1", "D1", t_seconds=900, value=12.0, ingest_delay=86400),
             reading("c", "L2", "D2", t_seconds=0, value=12.0), reading("d", "L2", "D2", t_seconds=900, value=12.0, ingest_delay=86400),
             reading("e", "L3", "D3", t_seconds=0, value=5.0), reading("f", "L3", "D3", t_seconds=900, value=5.0, ingest_delay=86400)]
    d = write_raw(spark, str(tmp_path), shipments=[shipment("S1")],
                  shipment_legs=[leg(f"L{i}", device=f"D{i}", end=120) for i in (1, 2, 3)], sensor_readings=reads)
    got = run_summary.daily_run_summary(spark, Layers(spark, d), os.path.join(str(tmp_path), "r")).collect()
    # L2 was at risk the day before already, and L3 never is
    assert [r.leg_id for r in got] == ["L1"]


def test_risk_reports_on_hand_worked_legs(spark):
    d1, d2, d3 = (dt.date(2024, 3, day) for day in (1, 2, 3))
    fact = spark.createDataFrame([
        ("S1", "P1", "R1", "C1", d1, 100.0, True, 60, 3.0, True, 10.0),
        ("S1", "P1", "R1", "C1", d1, 300.0, False, 10, 1.0, False, 30.0),
        ("S2", "P1", "R2", "C1", d3, 200.0, False, 0, 0.0, False, None),
        ("S3", "P2", "UNKNOWN", "C2", d3, 50.0, True, None, None, None, 5.0),
    ], "shipment_id string, product_id string, route_id string, carrier_id string, ship_date date, "
       "planned_distance_km double, has_cold_chain_break boolean, minutes_out_of_range bigint, "
       "max_temp_deviation_c double, spoilage_risk_flag boolean, estimated_emissions_kg double")
    routes = spark.createDataFrame([("R1", "truck"), ("R2", "air")], "route_id string, transport_mode string")
    products = spark.createDataFrame([("P1", "Chilled")], "product_id string, product_name string")
    calendar = spark.createDataFrame([(d1,), (d2,), (d3,)], "date_day date")

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(reports.risk_by_route_carrier(fact)) == [
        ("R1", "C1", 2, 2, 1, 0, 0.5, 1), ("R2", "C1", 1, 1, 0, 0, 0.0, 2), ("UNKNOWN", "C2", 1, 0, 0, 1, None, None)]
    # minutes 0, 10 and 60: the 90th percentile lies 0.8 of the way from 10 to 60
    assert rows(reports.exposure_by_product(fact, products)) == [
        ("P1", "Chilled", 3, 70 / 3, 10.0, 50.0, 60), ("P2", None, 0, None, None, None, None)]
    assert rows(reports.emissions_vs_risk(fact, routes)) == [
        ("R1", "truck", 2, 2, 1, 0, 0.5, 40.0, 20.0), ("R2", "air", 1, 1, 0, 0, 0.0, None, None),
        ("UNKNOWN", None, 1, 0, 0, 1, None, 5.0, 5.0)]
    assert rows(reports.risk_trend(fact, calendar)) == [
        (d1, 2, 2, 1, 0, 0.5), (d2, 0, 0, 0, 0, None), (d3, 2, 1, 0, 1, 0.0)]
    assert rows(reports.mode_tradeoff(fact, routes)) == [
        ("air", 1, 1, 0, 0, 0.0, None, None), ("truck", 2, 2, 1, 0, 0.5, 40.0, 0.1), (None, 1, 0, 0, 1, None, 5.0, 0.1)]
    assert rows(reports.shipment_risk_rollup(fact)) == [
        ("S1", 2, 2, 1, True, 60 + 10, 3.0, 40.0), ("S2", 1, 1, 0, False, 0, 0.0, None), ("S3", 1, 0, 0, None, None, None, 5.0)]
    assert rows(reports.risk_vs_ground_truth(fact)) == [(False, False, 2), (True, None, 1), (True, True, 1)]


def test_approximate_percentiles_are_observed_values_near_the_exact_rank(spark, sf01):
    lay = Layers(spark, sf01)
    fact = lay.leg_conditions
    exact = {r.product_id: r for r in reports.exposure_by_product(fact, lay.dim_product).collect()}
    approx = {r.product_id: r for r in
              reports.exposure_by_product(fact, lay.dim_product, approximate=True).collect()}
    values = {}
    for r in fact.filter(F.col("spoilage_risk_flag").isNotNull()).collect():
        values.setdefault(r.product_id, []).append(r.minutes_out_of_range)
    assert exact.keys() == approx.keys()
    for pid, a in approx.items():
        e = exact[pid]
        assert (a.scoreable_legs, a.max_minutes) == (e.scoreable_legs, e.max_minutes)
        if not e.scoreable_legs:
            assert a.median_minutes is None and a.p90_minutes is None
            continue
        vs = sorted(values[pid])
        n = len(vs)
        tol = max(1, int(0.01 * n))
        for p, got in ((0.5, a.median_minutes), (0.9, a.p90_minutes)):
            assert got in vs
            ranks = [i for i, v in enumerate(vs) if v == got]
            assert min(abs(i - p * (n - 1)) for i in ranks) <= tol


def test_break_threshold_fit_matches_brute_force(spark, sf01):
    fact = Layers(spark, sf01).leg_conditions
    rows = [(r.minutes_out_of_range, r.has_cold_chain_break)
            for r in fact.filter(F.col("spoilage_risk_flag").isNotNull()).collect()]
    best = None
    for t in range(0, 1441):
        tp = sum(1 for m, y in rows if m > t and y)
        fp = sum(1 for m, y in rows if m > t and not y)
        fn = sum(1 for m, y in rows if not m > t and y)
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else None
        if f1 is not None and (best is None or f1 > best[1]):
            best = (t, f1)
    got = jobs.break_threshold_fit(spark, sf01).collect()
    assert len(got) == 1 and got[0].threshold_minutes == best[0]
    assert abs(got[0].f1 - best[1]) < 1e-12


def test_drift_sensitivity_row_matches_the_rule(spark, sf01):
    rows = {(r.min_legs, r.min_bias_c): r for r in jobs.drift_threshold_sensitivity(spark, sf01).collect()}
    assert len(rows) == 20
    flagged = jobs.device_drift(spark, sf01).filter("is_drift_flagged").count()
    assert rows[(3, 1.5)].flagged_devices == flagged
    for ml in range(1, 6):
        devs = [rows[(ml, b)].flagged_devices for b in (1.0, 1.5, 2.0, 2.5)]
        assert devs == sorted(devs, reverse=True)


def test_device_failure_trend_warns_before_the_flag(spark, tmp_path):
    ships, legs, reads = [], [], []
    # made-up logger D drifting upward one leg per day: bias 0.2, 1.2, 1.6, 3.2
    for i, bias in enumerate([0.2, 1.2, 1.6, 3.2]):
        sid, lid = f"S{i}", f"L{i}"
        day = dt.date(2024, 3, 1) + dt.timedelta(days=i)
        ships.append(shipment(sid, day=day))
        legs.append((lid, sid, 1, "D", 10.0, dt.datetime.combine(day, dt.time(1)),
                     dt.datetime.combine(day, dt.time(2)), True, False))
        reads.append((f"r{i}", lid, "D", dt.datetime.combine(day, dt.time(1)),
                      dt.datetime.combine(day, dt.time(1, 1)), 5.0 + bias, "C"))
    d = write_raw(spark, str(tmp_path), shipments=ships, shipment_legs=legs, sensor_readings=reads)
    rows = jobs.device_failure_trend(spark, d).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.first_warning_day == dt.date(2024, 3, 3)
    assert r.first_flag_day == dt.date(2024, 3, 4)
    assert r.warning_lead_days == 1 and r.is_drift_flagged


def test_late_delivery_counts_readings_received_after_it(spark, tmp_path):
    from tests.builders import event

    reads = [reading("a", t_seconds=0, ingest_delay=10), reading("b", t_seconds=900, ingest_delay=5000),
             reading("c", t_seconds=4000, ingest_delay=10000)]
    evs = [event("e1", kind="delivered", t_seconds=3600, ingest_delay=-600)]
    d = write_raw(spark, str(tmp_path), shipments=[shipment("S1")], shipment_legs=[leg("L1")],
                  sensor_readings=reads, shipment_events=evs)
    rows = jobs.late_delivery_events(spark, d).collect()
    assert [(r.event_id, r.readings_after) for r in rows] == [("e1", 1)]


def test_quality_summary_of_hand_worked_rows(spark, tmp_path):
    # made-up rows, each problem a known number of times; D9 reads 4 degrees above the middle of the range on three legs
    legs = [leg("L1", end=60), leg("L1", end=60), *(leg(f"L{i}", seq=i, device="D9", end=30) for i in (2, 3, 4)), leg("L5", "S2", end=-20)]
    readings = [reading("r1"), reading("r1"), reading("r2", t_seconds=40), reading("r3", t_seconds=900), reading("r4", "none")]
    readings += [reading(f"d{i}{t}", f"L{i}", "D9", 900 * t, 9.0) for i in (2, 3, 4) for t in (0, 1)]
    shipments = [shipment(), shipment("S2", product=None), shipment("S2", product=None), shipment("S3", product=None, route=None)]
    events = [event("e1"), event("e2", kind="delivered", ingest_delay=-600), event("e3", kind="delivered", ingest_delay=-60),
              event("e4", "S2", kind="delivered"), event("e5", "S3", kind="Delivered", ingest_delay=-60)]
    raw = write_raw(spark, str(tmp_path), shipments=shipments, shipment_legs=legs, sensor_readings=readings, shipment_events=events)
    assert {r.metric: r.value for r in jobs.quality_summary(spark, raw).collect()} == {
        "products": 2, "carriers": 2, "routes": 1, "shipments": 4, "shipment_legs": 6, "sensor_readings": 11, "shipment_events": 5,
        "shipments_missing_product_ref": 2, "shipments_missing_route_ref": 1, "shipments_with_out_of_sequence_delivery": 1,
        # r2 follows r1 by 40 seconds; L1 has 2 of 5 readings, the legs of D9 have 2 of 3 each
        "duplicate_readings": 1, "readings_dropped": 6, "readings_from_drifted_devices": 6,
    }


def test_status_and_gaps_of_hand_worked_rows(spark, tmp_path):
    events = [event("e2", kind="delivered", t_seconds=900), event("e1"), event("e3", kind="delivered", t_seconds=300),
              event("e5", "S2", kind="Delivered", t_seconds=60), event("e4", "S2", t_seconds=60)]
    readings = [reading("r1"), reading("r2", device="D2", t_seconds=1000), reading("r3", t_seconds=2860)]
    legs = [leg(end=60), leg("L2", end=14), leg("L3", "no shipment")]
    raw = write_raw(spark, str(tmp_path), shipments=[shipment()], shipment_legs=legs, sensor_readings=readings, shipment_events=events)
    assert sorted(map(tuple, jobs.shipment_status(spark, raw).collect())) == [
        ("S1", 3, "e2", "delivered", at(900), True, at(300)), ("S2", 2, "e5", "Delivered", at(60), False, None)]
    assert sorted(map(tuple, jobs.leg_reading_gaps(spark, raw).collect())) == [("L1", 5, 3, 2, 31), ("L2", 1, 0, 1, None)]
