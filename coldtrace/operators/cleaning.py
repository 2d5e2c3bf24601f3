"""Cleaning: duplicate removal, unit conversion, logger drift and event order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.temperature import midpoint_deviation_decimal, to_celsius
from coldtrace.functions.timecols import whole_seconds_between
from coldtrace.operators.sizing import DIMENSION_ROWS, broadcast_if_small

READING_COLUMNS = [
    "reading_id", "leg_id", "device_id", "reading_ts", "ingested_at",
    "temperature_value", "temperature_unit",
]

DEFAULT_GAP_SECONDS = 60
DEFAULT_MIN_LEGS = 3
DEFAULT_MIN_BIAS_C = 1.5


def _series_window(series_keys=("leg_id", "device_id"),
                   order=("reading_ts", "reading_id")) -> Window:
    return Window.partitionBy(*series_keys).orderBy(*order)


def with_previous_timestamp(readings: DataFrame, series_keys=("leg_id", "device_id"),
                            ts: str = "reading_ts", tiebreak: str = "reading_id",
                            out: str = "prev_reading_ts") -> DataFrame:
    """Add the timestamp of the previous raw reading of the same series."""
    w = _series_window(series_keys, (ts, tiebreak))
    return readings.withColumn(out, F.lag(ts).over(w))


def mark_kept_readings(staged: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                       series_keys=("leg_id", "device_id")) -> DataFrame:
    """Add ``kept``: whether a reading is no rapid-fire duplicate within its series (leg and logger).

    Readings are ordered by time, ties by id.  A reading is kept when it is
    first or lies more than ``gap_seconds`` whole seconds after the reading
    just before it, kept or not, so 0, 50, 100 and 150 s keep only 0.
    Value, unit and arrival time play no part.
    """
    keep = F.col("prev_reading_ts").isNull() | (
        whole_seconds_between("prev_reading_ts", "reading_ts") > F.lit(gap_seconds)
    )
    return with_previous_timestamp(staged, series_keys).withColumn("kept", keep).drop("prev_reading_ts")


def dedup_readings(staged: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                   series_keys=("leg_id", "device_id")) -> DataFrame:
    """Drop rapid-fire duplicates within each series, by the rule of ``mark_kept_readings``."""
    return mark_kept_readings(staged, gap_seconds, series_keys).where("kept").drop("kept")


def normalize_units(deduped: DataFrame) -> DataFrame:
    """Add ``temperature_value_c``; originals are kept."""
    return deduped.withColumn(
        "temperature_value_c", to_celsius("temperature_value", "temperature_unit")
    )


def leg_ranges(staged_legs: DataFrame, staged_shipments: DataFrame,
               staged_products: DataFrame) -> DataFrame:
    """Legs whose shipment names a known product, with that product's range.

    The product master is tiny and broadcast after a size check; the join
    of legs to shipments shuffles on ``shipment_id``.
    """
    products = broadcast_if_small(
        staged_products.select("product_id", "safe_temp_min_c", "safe_temp_max_c"),
        DIMENSION_ROWS,
    )
    return (
        staged_legs.select("leg_id", "shipment_id")
        .join(staged_shipments.select("shipment_id", "product_id"), "shipment_id")
        .join(products, "product_id")
        .select("leg_id", "safe_temp_min_c", "safe_temp_max_c")
    )


def biased(min_bias_c: float) -> F.Column:
    """Whether the mean of ``dev_sum`` over ``dev_n`` is at least ``min_bias_c`` in size; null without readings.

    Both sides are compared as exact decimals, so no division rounds the mean.
    """
    least = F.lit(Decimal(str(min_bias_c))) * F.col("dev_n")
    return F.when(F.col("dev_n") > 0, F.abs("dev_sum") >= least)


def device_drift_from_series(series: DataFrame, min_legs: int = DEFAULT_MIN_LEGS,
                             min_bias_c: float = DEFAULT_MIN_BIAS_C) -> DataFrame:
    """Drift verdicts from per-(leg, logger) partial sums.

    ``series`` holds one row per (leg_id, device_id) whose leg has a known
    product, with ``dev_sum`` (decimal sum of midpoint deviations) and
    ``dev_n`` (their count).  The group-by on ``device_id`` aggregates
    map-side first, so a logger shared by a tenth of all legs still sends
    one partial row per task.
    """
    agg = series.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("legs_observed"),
        F.sum("dev_sum").alias("dev_sum"),
        F.sum("dev_n").alias("dev_n"),
    )
    mean = F.when(F.col("dev_n") > 0, F.col("dev_sum") / F.col("dev_n"))
    return agg.select(
        "device_id",
        F.col("legs_observed").cast("bigint").alias("legs_observed"),
        F.round(mean, 2).cast("double").alias("avg_deviation_c"),
        ((F.col("legs_observed") >= F.lit(min_legs)) & biased(min_bias_c))
        .alias("is_drift_flagged"),
        mean.alias("mean_deviation_exact"),
    )


def drift_series(normalized: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per (leg, logger): decimal sum and count of deviations from the range midpoint.

    Only readings whose leg has a known product take part.  When
    ``normalized`` is partitioned by ``leg_id`` the join to the leg ranges
    and this aggregate need no further shuffle of readings.
    """
    dev = midpoint_deviation_decimal("temperature_value_c", "safe_temp_min_c", "safe_temp_max_c")
    return (
        normalized.select("leg_id", "device_id", "temperature_value_c")
        .join(ranges.hint("merge"), "leg_id")
        .groupBy("leg_id", "device_id")
        .agg(F.sum(dev).alias("dev_sum"), F.count(dev).alias("dev_n"))
    )


def device_drift(normalized: DataFrame, staged_legs: DataFrame, staged_shipments: DataFrame,
                 staged_products: DataFrame, min_legs: int = DEFAULT_MIN_LEGS,
                 min_bias_c: float = DEFAULT_MIN_BIAS_C) -> DataFrame:
    """Per logger: legs observed, mean deviation from the range midpoint, drift flag.

    The mean is over readings (not legs) and rounded half away from zero to
    two places for display; the flag tests the unrounded mean.  Readings
    whose leg, shipment or product is unknown take no part.
    """
    ranges = leg_ranges(staged_legs, staged_shipments, staged_products)
    verdicts = device_drift_from_series(drift_series(normalized, ranges), min_legs, min_bias_c)
    return verdicts.drop("mean_deviation_exact")


def flagged_devices(drift: DataFrame) -> DataFrame:
    """Loggers whose drift verdict is true: one ``device_id`` column."""
    return drift.filter(F.col("is_drift_flagged")).select("device_id")


def flag_drifted_readings(normalized: DataFrame, drift: DataFrame) -> DataFrame:
    """Attach each reading's logger drift verdict, false when absent or null.

    Only flagged loggers are joined.  They are broadcast when a bounded
    count proves them few, which keeps the readings in place (and in their
    leg partitioning); beyond the bound the join shuffles on ``device_id``
    and the adaptive planner splits the shared-hub logger's partition.
    """
    from coldtrace.operators.sizing import DEVICE_ROWS

    flagged = broadcast_if_small(flagged_devices(drift).withColumn("_flag", F.lit(True)),
                                 DEVICE_ROWS)
    return normalized.join(flagged, "device_id", "left").select(
        *normalized.columns, F.coalesce(F.col("_flag"), F.lit(False)).alias("is_drift_flagged")
    )


def sequence_events(staged_events: DataFrame) -> DataFrame:
    """Number each shipment's events from 1 by event time, ties by id; arrival time is ignored."""
    w = Window.partitionBy("shipment_id").orderBy("event_ts", "event_id")
    return staged_events.withColumn("event_sequence", F.row_number().over(w).cast("bigint"))
