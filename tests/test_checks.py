"""Every check finds what it should on broken input and nothing on clean input."""

from __future__ import annotations

from coldtrace import jobs
from coldtrace.operators import checks
from tests.builders import event, leg, reading, shipment, write_raw


def _clean(spark, tmp_path):
    ships = [shipment("S1")]
    legs = [leg("L1", "S1", end=60)]
    reads = [reading(f"r{i}", t_seconds=i * 900) for i in range(4)]
    evs = [event("e1", kind="picked_up", t_seconds=0),
           event("e2", kind="delivered", t_seconds=3600)]
    return write_raw(spark, str(tmp_path), shipments=ships, shipment_legs=legs,
                     sensor_readings=reads, shipment_events=evs,
                     products=[("P1", "Chilled", 2.0, 8.0)],
                     carriers=[("C1", "Carrier one", "diesel", 0.9)])


def test_clean_input_passes_every_check(spark, tmp_path):
    d = _clean(spark, tmp_path)
    for name in ("check_unique", "check_not_null", "check_accepted_values", "check_relationships",
                 "check_rapid_fire", "check_unit_conversion", "check_row_count_parity",
                 "check_drift_unscoreable", "check_missing_metadata", "check_event_order",
                 "check_fact_dates"):
        assert getattr(jobs, name)(spark, d).count() == 0, name
    suite = jobs.check_suite(spark, d).collect()
    assert len(suite) == 69
    assert all(r.passed for r in suite), [r.check_name for r in suite if not r.passed]


def test_broken_input_fails_each_declared_check(spark, tmp_path):
    ships = [shipment("S1"), shipment("S1"), shipment("S2", product="P9", carrier=None)]
    legs = [leg("L1", "S1"), leg("L2", "S-none", device=None)]
    reads = [reading("r1", t_seconds=0), reading("r2", t_seconds=30, unit="f"),
             reading("r3", lid="L-none", t_seconds=0)]
    evs = [event("e1", kind="Delivered", t_seconds=0), event("e2", lid=None, t_seconds=10)]
    d = write_raw(spark, str(tmp_path), shipments=ships, shipment_legs=legs,
                  sensor_readings=reads, shipment_events=evs,
                  carriers=[("C1", "Carrier one", "Diesel", 0.9)])
    unique = {(r.table_name, r.value, r.occurrences) for r in jobs.check_unique(spark, d).collect()}
    assert unique == {("shipments", "S1", 2)}
    nulls = {(r.table_name, r.column_name): r.null_rows for r in jobs.check_not_null(spark, d).collect()}
    assert nulls == {("products", "safe_temp_max_c"): 1, ("shipments", "carrier_id"): 1,
                     ("shipment_legs", "device_id"): 1, ("shipment_events", "leg_id"): 1}
    values = {(r.table_name, r.value) for r in jobs.check_accepted_values(spark, d).collect()}
    assert values == {("carriers", "Diesel"), ("sensor_readings", "f"), ("shipment_events", "Delivered")}
    refs = {(r.child_table, r.child_column, r.value) for r in jobs.check_relationships(spark, d).collect()}
    assert refs == {("shipments", "product_id", "P9"), ("shipment_legs", "shipment_id", "S-none"),
                    ("sensor_readings", "leg_id", "L-none")}
    rapid = [r.reading_id for r in jobs.check_rapid_fire(spark, d).collect()]
    assert rapid == ["r2"]


def test_singular_checks_catch_broken_models(spark, tmp_path):
    d = _clean(spark, tmp_path)
    fact = jobs.leg_conditions(spark, d)
    from pyspark.sql import functions as F

    broken = fact.withColumn("has_missing_metadata", F.lit(True))
    assert checks.missing_metadata_violations(broken).count() == 1
    normalized = jobs.normalize_units(spark, d).withColumn("temperature_value_c", F.lit(99.0))
    assert checks.unit_conversion_errors(normalized).count() == 4
    events = jobs.stage_events(spark, d)
    assert checks.row_count_parity(events, events.limit(1)).collect()[0].asDict() == {
        "staged_events": 2, "sequenced_events": 1}
    flagged = jobs.flag_drifted_readings(spark, d).withColumn("is_drift_flagged", F.lit(True))
    assert checks.drift_unscoreable_violations(fact, flagged).count() == 1
    calendar = jobs.dim_date(spark, d).filter(F.lit(False))
    assert checks.fact_date_violations(fact, calendar).count() == 1
    deduped_twice = jobs.stage_readings(spark, d).unionByName(
        jobs.stage_readings(spark, d).withColumn("reading_id", F.concat("reading_id", F.lit("x"))))
    assert checks.rapid_fire(deduped_twice).count() == 4


def test_event_order_flags_misplaced_pickup_and_delivery(spark, tmp_path):
    evs = [event("e1", kind="delivered", t_seconds=0), event("e2", kind="picked_up", t_seconds=60)]
    d = write_raw(spark, str(tmp_path), shipment_events=evs)
    got = {(r.event_id, r.event_sequence, r.events_in_shipment)
           for r in jobs.check_event_order(spark, d).collect()}
    assert got == {("e1", 1, 2), ("e2", 2, 2)}


def test_null_rates(spark, tmp_path):
    ships = [shipment("S1", product=None), shipment("S1", product=None), shipment("S2", route=None),
             shipment("S3"), shipment("S4", product="P-dangling")]
    d = write_raw(spark, str(tmp_path), shipments=ships)
    r = jobs.shipment_null_rates(spark, d).collect()[0]
    assert (r.shipments, r.null_product, r.null_route) == (4, 1, 1)
    assert r.null_product_rate == 0.25
