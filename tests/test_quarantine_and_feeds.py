"""Quarantined builds, feeds of several column layouts, and the safer-carrier report."""

from __future__ import annotations

import os

import pytest

from coldtrace import jobs
from coldtrace.operators import reports
from coldtrace.plans import quarantine
from coldtrace.sources.raw import RawTables
from tests.builders import CARRIERS, PRODUCTS, ROUTES, event, leg, reading, shipment, write_raw

CLEAN = {
    "products": PRODUCTS[:1],
    "shipments": [shipment(), shipment("S2", product=None)],
    "shipment_legs": [leg(), leg("L2", "S2")],
    "sensor_readings": [reading("r1"), reading("r2", t_seconds=900, value=9.0), reading("r3", "L2")],
    "shipment_events": [event("e1"), event("e2", "S2", "L2")],
}


def _with(**more) -> dict:
    return {name: [*CLEAN.get(name, {"carriers": CARRIERS, "routes": ROUTES}.get(name, [])), *rows] for name, rows in {**dict.fromkeys(CLEAN, []), **more}.items()}


def test_rows_that_break_a_rule_take_what_refers_to_them_along(spark, tmp_path):
    # made-up rows, each with faults of its own
    raw = write_raw(spark, str(tmp_path / "raw"), **_with(
        products=PRODUCTS[1:], carriers=[("C3", "Odd fuel", "Diesel", 1.0)], routes=[("R2", "A", "B", "boat", 1.0)],
        shipments=[shipment("S3", carrier="C3"), shipment("S4", product="P2", route="R2"), shipment()],
        shipment_legs=[leg("L3", "S3"), leg("L4", "none")],
        sensor_readings=[reading("r4", "L3"), reading("r5", value=None, unit="f"), reading("r6", value=float("nan")), reading("r1")],
        shipment_events=[event("e3", "S3", "L3"), event("e4", kind="Delivered"), event("e5", lid=None)]))
    tables = RawTables(spark, raw)
    accepted, aside = quarantine.quarantine(spark, tables, str(tmp_path / "out"))
    broken = {r[0]: sorted(r.broken_rules) for table in aside.values() for r in table.collect()}
    assert broken == {
        "P2": ["not_null safe_temp_max_c"], "C3": ["accepted_values fuel_type"], "R2": ["accepted_values transport_mode"],
        "S3": ["relationships carrier_id"], "S4": ["relationships product_id", "relationships route_id"],
        "L3": ["relationships shipment_id"], "L4": ["relationships shipment_id"], "r4": ["relationships leg_id"],
        "r5": ["accepted_values temperature_unit", "temperature temperature_value"], "r6": ["temperature temperature_value"],
        "e3": ["relationships leg_id", "relationships shipment_id"], "e4": ["accepted_values event_type"], "e5": ["not_null leg_id"],
    }
    for name, rows in accepted.items():
        assert rows.count() + aside[name].count() == tables[name].distinct().count()


def test_clean_tables_give_the_plain_build(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path), **CLEAN)
    assert sorted(jobs.quarantine_and_build(spark, raw).collect()) == sorted(jobs.leg_conditions(spark, raw).collect())


def test_a_failed_check_stops_the_build(spark, tmp_path):
    # two different legs with one id pass every rule on single rows, but not the check of the key
    raw = write_raw(spark, str(tmp_path / "raw"), **_with(shipment_legs=[leg(km=7.0)]))
    with pytest.raises(RuntimeError, match="unique_shipment_legs_leg_id"):
        quarantine.quarantine_and_build(spark, RawTables(spark, raw), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out" / "build")


def test_readings_are_moved_once_to_be_examined_and_stored_once_a_change(spark, tmp_path):
    raw = RawTables(spark, write_raw(spark, str(tmp_path / "raw"), **CLEAN))
    plan = quarantine.examined(raw, "sensor_readings", {"shipment_legs": raw.shipment_legs})._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "reading_id" in line]
    assert not moved and "Exchange hashpartitioning(leg_id" in plan
    quarantine.quarantine_and_build(spark, raw, str(tmp_path / "out"))
    stored = {path.name for path in (tmp_path / "out" / "build").glob("*/*")}
    assert {"dedup_readings", "flag_drifted_readings", "leg_conditions"} <= stored
    assert not stored & {"stage_readings", "normalize_units"}


OLD_FILE = "record_no,leg_ref,probe,temp_f,measured_us,received_us\nv1,L1,D1,50.0,1709251200000001,1709251300000000\nv2,L1,D1,,1709252100000000,1709252200000000\n"
NEW_FILE = "received_us,battery_pct,measured_us,probe,leg_ref,temp_f,record_no\n1709253100000000,80,1709253000000000,D1,L1,212,v3\n"


def test_safer_carrier_and_what_it_emits(spark):
    def legs(route, carrier, flags):
        return [(route, carrier, flag, 10.0) for flag in flags]

    fact = spark.createDataFrame(
        [*legs("R1", "A", (True, True, False, None)), *legs("R1", "B", (True, False, False)), *legs("R1", "C", (True, False, False)),
         *legs("R1", "D", (None,)), *legs("R2", "A", (False,)), *legs("R2", "X", (True,)), *legs("UNKNOWN", "A", (True,))],
        "route_id string, carrier_id string, spoilage_risk_flag boolean, planned_distance_km double")
    carriers = spark.createDataFrame([("A", 2.0), ("B", 1.5), ("C", 0.5), ("D", None)], "carrier_id string, emissions_factor_kg_co2_per_km double")
    got = sorted(map(tuple, reports.safer_carrier_alternative(fact, carriers).collect()))
    third = 1 / 3
    assert got == [
        # B and C are equally safe, and C is cleaner; four legs of 10 km at 1.5 less
        ("R1", "A", 3, 2 / 3, "C", 3, third, -60.0),
        ("R1", "B", 3, third, None, None, None, None), ("R1", "C", 3, third, None, None, None, None),
        ("R1", "D", 0, None, None, None, None, None), ("R2", "A", 1, 0.0, None, None, None, None),
        # the factor of carrier X is not known
        ("R2", "X", 1, 1.0, "A", 1, 0.0, None),
    ]
