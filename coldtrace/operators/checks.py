"""Data-quality checks.  Each returns the violating rows; no rows means pass.

Key, null and accepted-value checks aggregate map-side before they shuffle,
so a hot key or a large group of copies costs one partial row per task.
Reference checks count child keys first and anti-join the counts to the
parent's keys, so the join sees one row per distinct child value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.timecols import whole_seconds_between
from coldtrace.operators.cleaning import DEFAULT_GAP_SECONDS, with_previous_timestamp
from coldtrace.operators.sizing import DIMENSION_ROWS, broadcast_if_small

UNIQUE_COLUMNS = ["table_name", "column_name", "value", "occurrences"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- generic checks

def unique_violations(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                F.col("occurrences").cast("bigint").alias("occurrences"))
    )


def null_counts(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Null rows per column, all columns in one pass: table_name, column_name, null_rows."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
        for c in columns
    ])).alias("s")
    return agg.select(stack).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "s.null_rows"
    )


def not_null_violations(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Declared not-null columns that hold at least one null, with the null row count."""
    return null_counts(df, columns, table_name).filter(F.col("null_rows") > 0)


def accepted_values_violations(df: DataFrame, column: str, values: tuple[str, ...],
                               table_name: str) -> DataFrame:
    """Non-null values outside ``values`` (exact match), with their row count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                F.col("occurrences").cast("bigint").alias("occurrences"))
    )


def relationship_violations(child: DataFrame, child_column: str, parent: DataFrame,
                            parent_column: str, child_table: str) -> DataFrame:
    """Non-null child values with no parent row, with the child rows holding each."""
    counts = (
        child.filter(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    keys = parent.select(F.col(parent_column).alias("value")).filter(F.col("value").isNotNull())
    return counts.join(keys, "value", "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.col("value").cast("string").alias("value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


# --------------------------------------------------------------------------- singular checks

def rapid_fire(readings: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Readings at most ``gap_seconds`` whole seconds after the previous one of their leg and logger."""
    prev = with_previous_timestamp(readings)
    return prev.filter(
        F.col("prev_reading_ts").isNotNull()
        & (whole_seconds_between("prev_reading_ts", "reading_ts") <= F.lit(gap_seconds))
    ).select("leg_id", "device_id", "reading_id", "reading_ts", "prev_reading_ts")


def unit_conversion_errors(normalized: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """``F`` rows off the conversion formula by more than ``tolerance``; ``C`` rows changed."""
    v, c, u = F.col("temperature_value"), F.col("temperature_value_c"), F.col("temperature_unit")
    expected = (v - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)
    bad_f = (u == F.lit("F")) & v.isNotNull() & (
        c.isNull() | (F.abs(c - expected) > F.lit(tolerance))
    )
    bad_c = (u == F.lit("C")) & v.isNotNull() & ~c.eqNullSafe(v)
    return normalized.filter(bad_f | bad_c).select(
        "reading_id", "temperature_unit", "temperature_value", "temperature_value_c"
    )


def row_count_parity(before: DataFrame, after: DataFrame,
                     names: tuple[str, str] = ("staged_events", "sequenced_events")) -> DataFrame:
    """One row with both row counts when they differ; none when equal.

    Both counts come from a single aggregate over the tagged union of the
    two inputs, so nothing is joined.
    """
    a, b = names
    tagged = before.select(F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        after.select(F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias(a),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias(b),
    )
    return counts.filter(F.col(a) != F.col(b))


def fully_drifted_legs(flagged_readings: DataFrame) -> DataFrame:
    """Legs with at least one reading where every reading comes from a flagged logger."""
    return (
        flagged_readings.groupBy("leg_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_drift_flagged")).alias("d"))
        .filter(F.col("n") == F.col("d"))
        .select("leg_id")
    )


def drift_unscoreable_violations(fact: DataFrame, flagged_readings: DataFrame) -> DataFrame:
    """Fully drifted legs that nonetheless carry a spoilage verdict."""
    return (
        fact.filter(F.col("spoilage_risk_flag").isNotNull())
        .join(fully_drifted_legs(flagged_readings), "leg_id", "left_semi")
        .select("leg_id", "spoilage_risk_flag")
    )


def missing_metadata_violations(fact: DataFrame) -> DataFrame:
    """Fact rows with a null key, or whose missing-metadata flag disagrees with UNKNOWN use."""
    p, r, c = F.col("product_id"), F.col("route_id"), F.col("carrier_id")
    uses_unknown = (p == F.lit("UNKNOWN")) | (r == F.lit("UNKNOWN"))
    bad = p.isNull() | r.isNull() | c.isNull() | ~F.col("has_missing_metadata").eqNullSafe(
        F.coalesce(uses_unknown, F.lit(False))
    )
    return fact.filter(bad).select("leg_id", "product_id", "route_id", "carrier_id",
                                   "has_missing_metadata")


def event_order_violations(sequenced: DataFrame) -> DataFrame:
    """Pickups not first and deliveries not last in their shipment (exact type names only)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("shipment_id"))
    t, s = F.col("event_type"), F.col("event_sequence")
    return (
        sequenced.withColumn("events_in_shipment", n.cast("bigint"))
        .filter(((t == F.lit("picked_up")) & (s != F.lit(1)))
                | ((t == F.lit("delivered")) & (s != F.col("events_in_shipment"))))
        .select("event_id", "shipment_id", "event_type", "event_sequence", "events_in_shipment")
    )


def fact_date_violations(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact legs whose ship date is null or has no calendar row."""
    days = broadcast_if_small(calendar.select(F.col("date_day").alias("ship_date")), DIMENSION_ROWS)
    return fact.select("leg_id", "ship_date").join(days, "ship_date", "left_anti").select(
        "leg_id", "ship_date"
    )


def null_reference_rates(staged_shipments: DataFrame) -> DataFrame:
    """Shipments, those lacking a product or a route, and the two rates."""
    per_shipment = staged_shipments.filter(F.col("shipment_id").isNotNull()).groupBy(
        "shipment_id").agg(F.max(F.col("product_id").isNull()).alias("np"),
                           F.max(F.col("route_id").isNull()).alias("nr"))
    counts = per_shipment.agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("np")).alias("null_product"),
        F.count_if(F.col("nr")).alias("null_route"),
    )

    def rate(c: str) -> Column:
        return F.when(F.col("shipments") > 0, F.col(c) / F.col("shipments"))

    return counts.select(
        F.col("shipments").cast("bigint"), F.col("null_product").cast("bigint"),
        F.col("null_route").cast("bigint"),
        rate("null_product").cast("double").alias("null_product_rate"),
        rate("null_route").cast("double").alias("null_route_rate"),
    )
