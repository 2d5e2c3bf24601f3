"""Named jobs over a folder of raw tables.

Every function here takes ``(spark, raw_dir)``: a session and the folder
holding the seven raw tables as ``<name>.parquet``.  Each returns a lazy
DataFrame; jobs that must write (the full rebuild, publishing, CSV round
trips, incremental refresh, streams) write under the session's checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.layers import Layers
from coldtrace.operators import star
from coldtrace.sources.raw import scan_raw


# --------------------------------------------------------------------------- sources

def scan_sensor_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sensor readings exactly as stored, repeated rows and NaN included."""
    return scan_raw(spark, raw_dir, "sensor_readings")


# --------------------------------------------------------------------------- staging

def stage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).products


def stage_carriers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).carriers


def stage_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).routes


def stage_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).shipments


def stage_legs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).legs


def stage_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).readings


def stage_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).events


# --------------------------------------------------------------------------- cleaning

def dedup_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).deduped


def normalize_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).normalized


def device_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).drift


def flag_drifted_readings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).flagged


def sequence_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).sequenced


# --------------------------------------------------------------------------- star

def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).dim_product


def dim_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).dim_route


def dim_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).dim_carrier


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).dim_date


def resolve_leg_metadata(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).leg_metadata


def reading_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).intervals


def range_deviation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).deviations


def leg_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Layers(spark, raw_dir).exposure


def spoilage_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = Layers(spark, raw_dir)
    return star.spoilage_risk(lay.leg_metadata, lay.exposure)


def spoilage_risk_unknown_unscoreable(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = Layers(spark, raw_dir)
    return star.spoilage_risk_unknown_unscoreable(lay.leg_metadata, lay.exposure, lay.dim_product)


def leg_emissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = Layers(spark, raw_dir)
    return star.leg_emissions(lay.leg_metadata, lay.dim_carrier)


def leg_conditions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The leg-grain fact of temperature exposure, spoilage risk and emissions."""
    return Layers(spark, raw_dir).leg_conditions


# --------------------------------------------------------------------------- checks

def _raw_checks(spark: SparkSession, raw_dir: str, kind: str) -> DataFrame:
    from functools import reduce

    from coldtrace.operators import checks as chk
    from coldtrace.sources.raw import RawTables
    from coldtrace.sources.schemas import ACCEPTED_VALUES, RAW_KEYS, RAW_NOT_NULL, RAW_RELATIONSHIPS

    raw = RawTables(spark, raw_dir)
    if kind == "unique":
        frames = [chk.unique_violations(raw[t], k, t) for t, k in RAW_KEYS.items()]
    elif kind == "not_null":
        frames = [chk.not_null_violations(raw[t], list(cols), t) for t, cols in RAW_NOT_NULL.items()]
    elif kind == "accepted_values":
        frames = [chk.accepted_values_violations(raw[t], c, v, t)
                  for (t, c), v in ACCEPTED_VALUES.items()]
    else:
        frames = [chk.relationship_violations(raw[child], col, raw[parent], pcol, child)
                  for child, col, parent, pcol in RAW_RELATIONSHIPS]
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key values held by more than one raw row, per declared key."""
    return _raw_checks(spark, raw_dir, "unique")


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null counts of raw columns declared not null, where any."""
    return _raw_checks(spark, raw_dir, "not_null")


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values outside the accepted lists of fuel, mode, unit and event type."""
    return _raw_checks(spark, raw_dir, "accepted_values")


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child key values without a parent row, per declared reference."""
    return _raw_checks(spark, raw_dir, "relationships")


def check_rapid_fire(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged readings within 60 whole seconds of the previous one of their leg and logger."""
    from coldtrace.operators import checks as chk
    from coldtrace.operators.staging import readings_by_leg

    return chk.rapid_fire(readings_by_leg(Layers(spark, raw_dir).readings))


def check_unit_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import checks as chk

    return chk.unit_conversion_errors(Layers(spark, raw_dir).normalized)


def check_row_count_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import checks as chk

    lay = Layers(spark, raw_dir)
    return chk.row_count_parity(lay.events, lay.sequenced)


def check_drift_unscoreable(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import checks as chk

    lay = Layers(spark, raw_dir)
    return chk.drift_unscoreable_violations(lay.leg_conditions, lay.flagged)


def check_missing_metadata(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import checks as chk

    return chk.missing_metadata_violations(Layers(spark, raw_dir).leg_conditions)


def check_event_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import checks as chk

    return chk.event_order_violations(Layers(spark, raw_dir).sequenced)


def check_fact_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import checks as chk

    lay = Layers(spark, raw_dir)
    return chk.fact_date_violations(lay.leg_conditions, lay.dim_date)


def shipment_null_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import checks as chk

    return chk.null_reference_rates(Layers(spark, raw_dir).shipments)


def check_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All 69 declared and singular checks: one row each with violations and pass/fail.

    Bronze checks read the raw tables as received; the others read the
    cleaned and star models.
    """
    from coldtrace.plans.suite import run_checks, suite_checks, suite_models

    return run_checks(suite_checks(), suite_models(Layers(spark, raw_dir).materialize_readings()))


# --------------------------------------------------------------------------- reports

def quality_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Table volumes and counts of each injected data problem, measured from the tables."""
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir).materialize_readings()
    return reports.quality_summary(lay.raw, lay.readings, lay.legs, lay.deduped, lay.drift_stats)


def risk_vs_ground_truth(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    return reports.risk_vs_ground_truth(Layers(spark, raw_dir).leg_conditions)


def risk_by_route_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    return reports.risk_by_route_carrier(Layers(spark, raw_dir).leg_conditions)


def exposure_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.exposure_by_product(lay.leg_conditions, lay.dim_product)


def exposure_by_product_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.exposure_by_product(lay.leg_conditions, lay.dim_product, approximate=True)


def emissions_vs_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.emissions_vs_risk(lay.leg_conditions, lay.dim_route)


def risk_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.risk_trend(lay.leg_conditions, lay.dim_date)


def mode_tradeoff(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.mode_tradeoff(lay.leg_conditions, lay.dim_route)


def shipment_risk_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    return reports.shipment_risk_rollup(Layers(spark, raw_dir).leg_conditions)


def risk_threshold_sweep(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    return reports.risk_threshold_sweep(Layers(spark, raw_dir).leg_conditions)


def break_threshold_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    return reports.break_threshold_fit(Layers(spark, raw_dir).leg_conditions)


def drift_threshold_sensitivity(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.drift_threshold_sensitivity(lay.drift_stats, lay.readings)


def device_failure_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loggers whose recent bias warns of drift before the cumulative rule flags them."""
    from pyspark.sql import functions as F

    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    series = lay.series.filter(F.col("product_known"))
    return reports.device_failure_trend(series, lay.legs, lay.drift_stats)


def shipment_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    return reports.shipment_status(Layers(spark, raw_dir).sequenced)


def late_delivery_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.late_delivery_events(lay.events, lay.deduped)


def leg_reading_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.leg_reading_gaps(lay.leg_metadata, lay.deduped)


def leg_reading_gaps_by_logger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected and received readings per leg and logger, for legs that switch loggers."""
    from coldtrace.operators import coverage

    lay = Layers(spark, raw_dir)
    return coverage.leg_reading_gaps_by_logger(lay.leg_metadata, lay.deduped)


def excursion_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every unbroken stay outside the safe range, leg by leg."""
    from coldtrace.operators import episodes

    lay = Layers(spark, raw_dir).materialize_readings()
    intervals = star.reading_intervals(lay.flagged, lay.leg_metadata, lay.dim_product, "reading_ts")
    return episodes.excursion_episodes(star.range_deviation(intervals))


def safer_carrier_alternative(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which carrier is safer on the same route, and what switching to it emits."""
    from coldtrace.operators import reports

    lay = Layers(spark, raw_dir)
    return reports.safer_carrier_alternative(lay.leg_conditions, lay.dim_carrier)


def daily_new_risk_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every arrival day, the legs that became at risk with it."""
    from coldtrace.plans import risk_history

    return risk_history.daily_new_risk_flags(Layers(spark, raw_dir))


# --------------------------------------------------------------------------- writers

def export_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the raw readings as headed CSV and return the rows read back from the files."""
    import os

    from coldtrace.plans.workspace import new_work_dir
    from coldtrace.sources import csv

    path = os.path.join(new_work_dir(spark, "export_csv"), "sensor_readings.csv")
    return csv.export_csv(scan_raw(spark, raw_dir, "sensor_readings"), path)


def publish_layers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish all 17 models for the dev target and for a pull-request target (ci, pr_42)."""
    from coldtrace.plans import publish
    from coldtrace.plans.workspace import new_work_dir

    warehouse = new_work_dir(spark, "warehouse")
    layers = Layers(spark, raw_dir)
    dev = publish.publish_layers(spark, layers, "dev", "analytics", warehouse)
    ci = publish.publish_layers(spark, layers, "ci", "pr_42", warehouse)
    return dev.unionByName(ci)


def build_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full rebuild to written star tables; returns the fact read back from its table."""
    from coldtrace.plans import rebuild
    from coldtrace.plans.workspace import new_work_dir

    return rebuild.build_star_schema(spark, Layers(spark, raw_dir), new_work_dir(spark, "star"))


def build_and_test(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build every model in order, checking each after it is written; report per check."""
    from coldtrace.plans import rebuild
    from coldtrace.plans.workspace import new_work_dir

    return rebuild.build_and_test(spark, Layers(spark, raw_dir), new_work_dir(spark, "build"))


def daily_run_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Legs that became at risk with the latest arrival day; the run record is written beside."""
    from coldtrace.plans import run_summary
    from coldtrace.plans.workspace import new_work_dir

    return run_summary.daily_run_summary(spark, Layers(spark, raw_dir).materialize_readings(),
                                         new_work_dir(spark, "daily_run"))


def quarantine_and_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Set aside raw rows that break a rule, then build and check the star schema from the rest."""
    from coldtrace.plans import quarantine
    from coldtrace.plans.workspace import new_work_dir

    return quarantine.quarantine_and_build(spark, Layers(spark, raw_dir).raw, new_work_dir(spark, "quarantine"))
