"""The daily run summary: legs that became at risk with the latest day's arrivals."""

from __future__ import annotations

import os
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.timecols import utc_date
from coldtrace.layers import Layers
from coldtrace.plans.publish import model_frames
from coldtrace.plans.suite import run_checks, suite_checks, suite_models

SUMMARY_COLUMNS = ["leg_id", "shipment_id", "route_id", "carrier_id", "minutes_out_of_range",
                   "previous_flag"]


def latest_arrival_day(readings: DataFrame):
    """The last UTC calendar day of ``ingested_at`` over readings (one aggregate)."""
    return readings.agg(F.max(utc_date("ingested_at")).alias("d")).first().d


def newly_at_risk(before: DataFrame, after: DataFrame) -> DataFrame:
    """Legs at risk in ``after`` whose verdict in ``before`` was false, null or absent."""
    prev = before.select("leg_id", F.col("spoilage_risk_flag").alias("previous_flag"))
    return (
        after.filter(F.col("spoilage_risk_flag"))
        .join(prev, "leg_id", "left")
        .filter(~F.coalesce(F.col("previous_flag"), F.lit(False)))
        .select(*SUMMARY_COLUMNS)
    )


def record_run(spark: SparkSession, layers: Layers, run_dir: str) -> None:
    """Write the row count of every built model and the result of every check of the run."""
    frames = model_frames(layers)
    counts = None
    for name, df in frames.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("model"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    counts.write.mode("overwrite").parquet(os.path.join(run_dir, "row_counts"))
    run_checks(suite_checks(), suite_models(layers)).write.mode("overwrite").parquet(
        os.path.join(run_dir, "checks"))


def daily_run_summary(spark: SparkSession, layers: Layers, run_dir: str) -> DataFrame:
    """Compare the fact before and after the latest arrival day; record the run.

    Before: readings and events that arrived before the latest day, with
    every master, shipment and leg row.  After: everything.  The result is
    written under ``run_dir`` beside the run record and returned read back.
    """
    raw = layers.raw
    day = latest_arrival_day(raw.sensor_readings)
    # A plain comparison of the stored column, which lets the scan skip row groups.
    earlier = F.col("ingested_at") < F.lit(datetime.combine(day, time(), timezone.utc))
    before_raw = raw.with_tables(
        sensor_readings=raw.sensor_readings.filter(earlier),
        shipment_events=raw.shipment_events.filter(earlier),
    )
    before = Layers(spark, layers.location, before_raw).leg_conditions
    record_run(spark, layers, os.path.join(run_dir, "run_record"))
    out = os.path.join(run_dir, "newly_at_risk")
    newly_at_risk(before, layers.leg_conditions).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
