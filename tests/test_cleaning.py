"""Dedup, unit conversion, drift and event order on small hand-built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldtrace import jobs
from tests.builders import event, leg, reading, shipment, write_raw


def _kept(spark, tmp_path, readings):
    d = write_raw(spark, str(tmp_path), sensor_readings=readings)
    return sorted(r.reading_id for r in jobs.dedup_readings(spark, d).collect())


@pytest.mark.parametrize("times,kept", [
    ([0, 5, 900], ["a", "c"]),
    ([0, 60], ["a"]),
    ([0, 60.9], ["a"]),
    ([0, 61], ["a", "b"]),
    ([0, 50, 100, 150], ["a"]),
])
def test_dedup_compares_with_previous_raw_reading(spark, tmp_path, times, kept):
    rows = [reading(rid, t_seconds=t) for rid, t in zip("abcd", times)]
    assert _kept(spark, tmp_path, rows) == kept


def test_dedup_same_instant_keeps_lower_id_and_series_are_independent(spark, tmp_path):
    rows = [reading("b", t_seconds=0), reading("a", t_seconds=0),
            reading("c", device="D2", t_seconds=5), reading("d", device="D1", t_seconds=5)]
    assert _kept(spark, tmp_path, rows) == ["a", "c"]


def test_dedup_collapses_exact_copies_and_is_idempotent(spark, tmp_path):
    rows = [reading("a", t_seconds=0), reading("a", t_seconds=0), reading("b", t_seconds=900),
            reading("b", t_seconds=900), reading("c", t_seconds=930)]
    d = write_raw(spark, str(tmp_path), sensor_readings=rows)
    once = jobs.dedup_readings(spark, d)
    assert sorted(r.reading_id for r in once.collect()) == ["a", "b"]
    from coldtrace.operators.cleaning import dedup_readings
    twice = dedup_readings(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_unit_conversion_only_exact_f(spark, tmp_path):
    rows = [reading("a", value=41.0, unit="F", t_seconds=0),
            reading("b", value=40.0, unit="F", t_seconds=1000),
            reading("c", value=-4.0, unit="F", t_seconds=2000),
            reading("d", value=5.123, unit="C", t_seconds=3000),
            reading("e", value=41.0, unit="f", t_seconds=4000),
            reading("f", value=None, unit="F", t_seconds=5000),
            reading("g", value=float("nan"), unit="C", t_seconds=6000),
            reading("h", value=7.0, unit=None, t_seconds=7000)]
    d = write_raw(spark, str(tmp_path), sensor_readings=rows)
    got = {r.reading_id: r.temperature_value_c for r in jobs.normalize_units(spark, d).collect()}
    assert got == {"a": 5.0, "b": 4.44, "c": -20.0, "d": 5.123, "e": 41.0, "f": None,
                   "g": None, "h": 7.0}


def _drift_tables(legs_by_device, product="P1"):
    """One shipment per leg; every reading of a leg has the given deviation from midpoint 5."""
    shipments, legs, readings = [], [], []
    n = 0
    for device, leg_devs in legs_by_device.items():
        for i, devs in enumerate(leg_devs):
            sid, lid = f"S{device}{i}", f"L{device}{i}"
            shipments.append(shipment(sid, product=product))
            legs.append(leg(lid, sid, device=device, end=600))
            for j, dv in enumerate(devs):
                n += 1
                readings.append(reading(f"r{n:04d}", lid, device, t_seconds=j * 900, value=5.0 + dv))
    return dict(shipments=shipments, shipment_legs=legs, sensor_readings=readings)


@pytest.mark.parametrize("legs_by_device,mean,flag", [
    ({"D": [[1.5], [1.5], [1.5]]}, 1.5, True),
    ({"D": [[1.496], [1.496], [1.496]]}, 1.5, False),
    ({"D": [[-2.0], [-2.0], [-2.0]]}, -2.0, True),
    ({"D": [[4.0], [4.0]]}, 4.0, False),
    ({"D": [[2.0] * 8, [0.0], [0.0]]}, 1.6, True),
    ({"D": [[1.0, 1.01], [1.0, 1.01], [1.0, 1.01]]}, 1.01, False),
])
def test_device_drift_mean_over_readings(spark, tmp_path, legs_by_device, mean, flag):
    d = write_raw(spark, str(tmp_path), **_drift_tables(legs_by_device))
    rows = jobs.device_drift(spark, d).collect()
    assert len(rows) == 1
    assert rows[0].avg_deviation_c == mean
    assert rows[0].is_drift_flagged is flag


def test_device_on_unknown_products_only_has_no_verdict_and_reads_false(spark, tmp_path):
    tables = _drift_tables({"D": [[5.0], [5.0], [5.0]]}, product=None)
    d = write_raw(spark, str(tmp_path), **tables)
    assert jobs.device_drift(spark, d).count() == 0
    flags = {r.is_drift_flagged for r in jobs.flag_drifted_readings(spark, d).collect()}
    assert flags == {False}


def test_sequence_ignores_arrival_time(spark, tmp_path):
    evs = [event("e1", kind="picked_up", t_seconds=0),
           event("e2", kind="arrived_checkpoint", t_seconds=3600, ingest_delay=60),
           # a delivery received before the checkpoint was received
           event("e3", kind="delivered", t_seconds=7200, ingest_delay=-4000)]
    d = write_raw(spark, str(tmp_path), shipment_events=evs)
    seq = {r.event_id: r.event_sequence for r in jobs.sequence_events(spark, d).collect()}
    assert seq == {"e1": 1, "e2": 2, "e3": 3}
    assert jobs.check_event_order(spark, d).count() == 0


def test_calendar_bounds_and_weekdays(spark, tmp_path):
    import datetime as dt
    ships = [shipment("S1", day=dt.date(2024, 2, 28))]
    legs = [("L1", "S1", 1, "D1", 1.0, dt.datetime(2024, 2, 28, 1), dt.datetime(2024, 3, 3, 1),
             True, False)]
    d = write_raw(spark, str(tmp_path), shipments=ships, shipment_legs=legs)
    rows = jobs.dim_date(spark, d).orderBy("date_day").collect()
    assert [r.day_of_week for r in rows] == [4, 5, 6, 7, 1]
    assert [r.is_weekend for r in rows] == [False, False, False, True, True]
    assert rows[0].day_name == "Wednesday" and rows[0].month_name == "February"


def test_order_and_partitioning_do_not_change_results(spark, tmp_path, sf001):
    from coldtrace.layers import Layers
    from coldtrace.sources.raw import RawTables

    raw = RawTables(spark, sf001)
    shuffled = raw.with_tables(sensor_readings=raw.sensor_readings.repartition(13)
                               .orderBy(F.rand(7)))
    a = Layers(spark, sf001).leg_conditions.collect()
    b = Layers(spark, sf001, shuffled).leg_conditions.collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
