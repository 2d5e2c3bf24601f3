"""Full rebuilds: the star schema, and the build that checks each model as it goes.

Both are full rebuilds: every written table is overwritten, so rerunning,
or rerunning after a stop at any point, leaves the same tables as one
clean run and never appends rows twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.layers import Layers
from coldtrace.operators import cleaning, star
from coldtrace.plans.publish import (BRONZE_MODELS, GOLD_MODELS, SILVER_MODELS, layer_of,
                                     model_frames, staged_frames)
from coldtrace.plans.suite import Check, bronze_checks, gold_checks, run_checks, silver_checks, \
    singular_checks

# Consecutive ids and times shrink far more with it than with Parquet's usual snappy.
COMPRESSION = "zstd"
STAR_TABLES = ("dim_product", "dim_route", "dim_carrier", "dim_date", "leg_conditions")


def build_star_schema(spark: SparkSession, layers: Layers, target_dir: str,
                      threshold_minutes: int = star.DEFAULT_RISK_MINUTES) -> DataFrame:
    """Rebuild everything from the raw tables; return the written fact, read back.

    Staging and cleaning models are registered as session views under
    their own names; the four dimensions and the fact are written as
    Parquet tables under ``target_dir``, each replaced in full.
    """
    frames = model_frames(layers)
    for model in (*BRONZE_MODELS, *SILVER_MODELS):
        frames[model].createOrReplaceTempView(model)
    frames["leg_conditions"] = layers.fact(threshold_minutes)
    for model in STAR_TABLES:
        frames[model].write.mode("overwrite").parquet(os.path.join(target_dir, model))
    return spark.read.parquet(os.path.join(target_dir, "leg_conditions")).select(*star.FACT_COLUMNS)


# --------------------------------------------------------------------------- build with checks

UPSTREAM: dict[str, tuple[str, ...]] = {
    **{m: () for m in BRONZE_MODELS},
    "dedup_readings": ("stage_readings",),
    "normalize_units": ("dedup_readings",),
    "device_drift": ("normalize_units", "stage_legs", "stage_shipments", "stage_products"),
    "flag_drifted_readings": ("normalize_units", "device_drift"),
    "sequence_events": ("stage_events",),
    "dim_product": ("stage_products",),
    "dim_route": ("stage_routes",),
    "dim_carrier": ("stage_carriers",),
    "dim_date": ("stage_shipments", "stage_legs"),
    "leg_conditions": ("flag_drifted_readings", "stage_legs", "stage_shipments", "dim_product",
                       "dim_carrier"),
}

BUILD_COLUMNS = ["model", "layer", "status", "check_name", "kind", "severity", "violations",
                 "passed"]


@dataclass(frozen=True)
class BuildPolicy:
    """Which failed checks stop downstream models.

    By default every failed check stops downstream models.  Without
    ``strict`` only a failed key check (unique or not null on a model's key)
    or a failed singular check does, since the grain of what follows would
    be wrong; other failures are then reported as warnings.
    """

    strict: bool = True

    def severity(self, check: Check, key_columns: dict[str, str]) -> str:
        if self.strict or check.kind == "singular":
            return "error"
        if check.kind in ("unique", "not_null") and key_columns.get(check.model) == check.column:
            return "error"
        return "warn"


MODEL_KEYS = {
    "stage_products": "product_id", "stage_carriers": "carrier_id", "stage_routes": "route_id",
    "stage_shipments": "shipment_id", "stage_legs": "leg_id", "stage_readings": "reading_id",
    "stage_events": "event_id", "dedup_readings": "reading_id", "normalize_units": "reading_id",
    "device_drift": "device_id", "flag_drifted_readings": "reading_id",
    "sequence_events": "event_id", "dim_product": "product_id", "dim_route": "route_id",
    "dim_carrier": "carrier_id", "dim_date": "date_day", "leg_conditions": "leg_id",
}


def _model_from_built(name: str, built: dict[str, DataFrame], layers: Layers,
                      threshold_minutes: int) -> DataFrame:
    """Define a model over the already-written upstream models."""
    b = built
    if name in BRONZE_MODELS:
        return staged_frames(layers)[name]
    if name == "dedup_readings":
        from coldtrace.operators.staging import readings_by_leg
        return cleaning.dedup_readings(readings_by_leg(b["stage_readings"]))
    if name == "normalize_units":
        return cleaning.normalize_units(b["dedup_readings"])
    if name == "device_drift":
        return cleaning.device_drift(b["normalize_units"], b["stage_legs"], b["stage_shipments"],
                                     b["stage_products"])
    if name == "flag_drifted_readings":
        return cleaning.flag_drifted_readings(b["normalize_units"], b["device_drift"])
    if name == "sequence_events":
        return cleaning.sequence_events(b["stage_events"])
    if name == "dim_product":
        return star.dim_product(b["stage_products"])
    if name == "dim_route":
        return star.dim_route(b["stage_routes"])
    if name == "dim_carrier":
        return star.dim_carrier(b["stage_carriers"])
    if name == "dim_date":
        return star.dim_date(b["stage_shipments"], b["stage_legs"])
    if name == "leg_conditions":
        meta = star.resolve_leg_metadata(b["stage_legs"], b["stage_shipments"])
        intervals = star.reading_intervals(b["flag_drifted_readings"], meta, b["dim_product"])
        exposure = star.leg_exposure(star.range_deviation(intervals))
        return star.assemble_fact(meta, exposure, b["dim_carrier"], threshold_minutes)
    raise KeyError(name)


def _checks_by_model(policy: BuildPolicy) -> dict[str, list[Check]]:
    out: dict[str, list[Check]] = {}
    for c in bronze_checks() + silver_checks() + gold_checks() + singular_checks():
        sev = policy.severity(c, MODEL_KEYS)
        out.setdefault(c.model, []).append(Check(c.name, c.model, c.column, c.kind, sev, c.values,
                                                 c.parent, c.parent_column))
    return out


def build_and_test(spark: SparkSession, layers: Layers, target_dir: str,
                   policy: BuildPolicy = BuildPolicy(),
                   threshold_minutes: int = star.DEFAULT_RISK_MINUTES,
                   views: tuple[str, ...] = ()) -> DataFrame:
    """Build the 17 models in dependency order, checking each right after it is written.

    Each model is written to ``target_dir/<layer>/<model>`` (replacing any
    earlier contents) and read back, which also cuts the lineage for the
    models downstream.  Models in ``views`` are not written but read through
    to the tables they are made of; name those whose rows another table
    holds already.  Each model's checks then run; a model whose upstream has a
    failed error-severity check is skipped, and so is everything below it.
    Returns one row per check of every model (a skipped model's checks
    have null counts) with the model's status.
    """
    order = list(BRONZE_MODELS) + list(SILVER_MODELS) + list(GOLD_MODELS)
    checks = _checks_by_model(policy)
    built: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    rows: list[tuple] = []
    for name in order:
        layer = layer_of(name)
        if any(up in blocked or up not in built for up in UPSTREAM[name]):
            blocked.add(name)
            for c in checks.get(name, []):
                rows.append((name, layer, "skipped", c.name, c.kind, c.severity, None, None))
            continue
        built[name] = _model_from_built(name, built, layers, threshold_minutes)
        if name not in views:
            path = os.path.join(target_dir, layer, name)
            built[name].write.mode("overwrite").parquet(path, compression=COMPRESSION)
            built[name] = spark.read.parquet(path)
        model_checks = [c for c in checks.get(name, [])
                        if c.parent is None or c.parent in built]
        for c in checks.get(name, []):
            if c not in model_checks:  # its parent model was not built
                rows.append((name, layer, "skipped", c.name, c.kind, c.severity, None, None))
        results = run_checks(model_checks, built).collect() if model_checks else []
        failed = False
        for r in results:
            rows.append((name, layer, "built", r.check_name, r.kind, r.severity, r.violations,
                         r.passed))
            failed = failed or (r.severity == "error" and not r.passed)
        if failed:
            blocked.add(name)
    schema = ("model string, layer string, status string, check_name string, kind string, "
              "severity string, violations bigint, passed boolean")
    return spark.createDataFrame(rows, schema).withColumn(
        "status", F.when(F.col("model").isin(*blocked) & (F.col("status") == "built"),
                         F.lit("failed")).otherwise(F.col("status"))
    )
