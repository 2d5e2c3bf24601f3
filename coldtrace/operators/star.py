"""Star schema: dimensions and the leg-grain fact of exposure, risk and emissions.

The per-reading operators (``reading_intervals``, ``range_deviation``,
``leg_exposure``) state the fact's rules one step at a time.
``leg_conditions`` computes the same numbers in a plan built for volume:
readings move once, by leg, and are folded to one row per leg and logger
before any logger-keyed work, so the drift verdicts are joined to partial
sums instead of to every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.temperature import midpoint_deviation_decimal
from coldtrace.functions.temperature import range_deviation as deviation_expr
from coldtrace.functions.timecols import utc_date, whole_minutes_between
from coldtrace.operators.sizing import DEVICE_ROWS, DIMENSION_ROWS, broadcast_if_small

UNKNOWN = "UNKNOWN"
DEFAULT_RISK_MINUTES = 30

FACT_COLUMNS = [
    "leg_id", "shipment_id", "leg_sequence", "device_id", "product_id", "route_id",
    "carrier_id", "ship_date", "leg_start_ts", "leg_end_ts", "planned_distance_km",
    "is_final_leg", "has_cold_chain_break", "has_missing_metadata", "minutes_out_of_range",
    "max_temp_deviation_c", "has_drift_affected_readings", "pct_readings_drift_flagged",
    "spoilage_risk_flag", "estimated_emissions_kg",
]

EXPOSURE_COLUMNS = [
    "leg_id", "total_readings", "drift_flagged_readings", "clean_readings",
    "minutes_out_of_range", "max_temp_deviation_c",
]


# --------------------------------------------------------------------------- dimensions

def dim_product(staged_products: DataFrame) -> DataFrame:
    """Staged products plus an ``UNKNOWN`` member with a null range."""
    spark = staged_products.sparkSession
    unknown = spark.createDataFrame(
        [(UNKNOWN, "Unknown product", None, None)], staged_products.schema
    )
    return staged_products.unionByName(unknown)


def dim_route(staged_routes: DataFrame) -> DataFrame:
    """Staged routes plus an ``UNKNOWN`` member with every attribute null."""
    spark = staged_routes.sparkSession
    unknown = spark.createDataFrame([(UNKNOWN, None, None, None, None)], staged_routes.schema)
    return staged_routes.unionByName(unknown)


def dim_carrier(staged_carriers: DataFrame) -> DataFrame:
    """Staged carriers passed through; there is no unknown member."""
    return staged_carriers


def dim_date(staged_shipments: DataFrame, staged_legs: DataFrame) -> DataFrame:
    """One row per day from the first ship date to the UTC date of the last leg end.

    Both ends are included.  Day of week runs from Sunday 1 to Saturday 7;
    names are English and capitalised.  The bounds are two global
    aggregates (partial per task, one row each); the calendar itself is
    bounded by the span of days, not by the data volume.
    """
    bounds = (
        staged_shipments.select(F.col("ship_date").alias("lo"), F.lit(None).cast("date").alias("hi"))
        .unionByName(staged_legs.select(F.lit(None).cast("date").alias("lo"),
                                        utc_date("leg_end_ts").alias("hi")))
        .agg(F.min("lo").alias("first_day"), F.max("hi").alias("last_day"))
    )
    days = (
        bounds.filter(F.col("first_day") <= F.col("last_day"))
        .select(F.explode(F.sequence("first_day", "last_day")).alias("date_day"))
    )
    dow = F.dayofweek("date_day")
    return days.select(
        "date_day",
        F.year("date_day").cast("bigint").alias("year"),
        F.month("date_day").cast("bigint").alias("month"),
        F.dayofmonth("date_day").cast("bigint").alias("day_of_month"),
        dow.cast("bigint").alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )


# --------------------------------------------------------------------------- leg metadata

def resolve_leg_metadata(staged_legs: DataFrame, staged_shipments: DataFrame) -> DataFrame:
    """Legs with their shipment's date and references; null product or route become UNKNOWN.

    Legs of missing shipments are dropped.  ``has_missing_metadata`` is true
    exactly when the shipment's product or route is null; dangling keys are
    kept as they are and do not set it.
    """
    s = staged_shipments.select(
        "shipment_id", "ship_date", "carrier_id",
        F.col("product_id").alias("_product_id"), F.col("route_id").alias("_route_id"),
    )
    return staged_legs.join(s, "shipment_id").select(
        "leg_id", "shipment_id", "leg_sequence", "device_id", "planned_distance_km",
        "leg_start_ts", "leg_end_ts", "is_final_leg", "has_cold_chain_break",
        "ship_date", "carrier_id",
        F.coalesce("_product_id", F.lit(UNKNOWN)).alias("product_id"),
        F.coalesce("_route_id", F.lit(UNKNOWN)).alias("route_id"),
        (F.col("_product_id").isNull() | F.col("_route_id").isNull()).alias("has_missing_metadata"),
    )


def _leg_bounds(leg_metadata: DataFrame, dim_products: DataFrame) -> DataFrame:
    products = broadcast_if_small(
        dim_products.select("product_id", "safe_temp_min_c", "safe_temp_max_c"), DIMENSION_ROWS
    )
    return leg_metadata.select("leg_id", "leg_end_ts", "product_id").join(
        products, "product_id", "left"
    )


def _interval_window() -> Window:
    return Window.partitionBy("leg_id").orderBy("reading_ts", "reading_id")


def _minutes_to_next(ts: str = "reading_ts", end: str = "leg_end_ts") -> F.Column:
    nxt = F.coalesce(F.lead(ts).over(_interval_window()), F.col(end))
    return whole_minutes_between(F.col(ts), nxt).cast("bigint")


# --------------------------------------------------------------------------- per-reading steps

def reading_intervals(flagged_readings: DataFrame, leg_metadata: DataFrame,
                      dim_products: DataFrame, *keep: str) -> DataFrame:
    """Each reading with its leg's safe range and whole minutes to the next reading or leg end.

    Intervals run over all readings of the leg, every logger and drift
    state, ordered by time then id; the last one runs to the leg end and may
    be negative.  Readings of legs outside ``leg_metadata`` are dropped.
    ``keep`` names further columns of the readings to return.
    """
    legs = _leg_bounds(leg_metadata, dim_products)
    return flagged_readings.join(legs.hint("merge"), "leg_id").select(
        "reading_id", "leg_id", "temperature_value_c", "is_drift_flagged",
        "safe_temp_min_c", "safe_temp_max_c",
        _minutes_to_next().alias("minutes_until_next_reading_or_leg_end"), *keep,
    )


def range_deviation(intervals: DataFrame) -> DataFrame:
    """Add ``deviation_c``: degrees outside the safe range, 0 inside, null without a bound."""
    return intervals.withColumn(
        "deviation_c", deviation_expr("temperature_value_c", "safe_temp_min_c", "safe_temp_max_c")
    )


def leg_exposure(deviations: DataFrame) -> DataFrame:
    """Per leg: reading counts by drift state, clean minutes out of range, worst clean deviation."""
    clean = ~F.col("is_drift_flagged")
    minutes = F.when(
        clean & (F.col("deviation_c") > 0),
        F.greatest(F.col("minutes_until_next_reading_or_leg_end"), F.lit(0)),
    ).otherwise(F.lit(0))
    return deviations.groupBy("leg_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_readings"),
        F.count_if(F.col("is_drift_flagged")).cast("bigint").alias("drift_flagged_readings"),
        F.count_if(clean).cast("bigint").alias("clean_readings"),
        F.sum(minutes).cast("bigint").alias("minutes_out_of_range"),
        F.max(F.when(clean, F.col("deviation_c"))).alias("max_temp_deviation_c"),
    )


# --------------------------------------------------------------------------- leg verdicts

def _verdict_columns(exposure_present: F.Column, threshold_minutes: int,
                     range_known: F.Column | None = None) -> list[F.Column]:
    flag = (
        F.when(~exposure_present | (F.col("clean_readings") == 0), F.lit(None).cast("boolean"))
        .otherwise(F.col("minutes_out_of_range") > F.lit(threshold_minutes))
    )
    if range_known is not None:
        flag = F.when(range_known, flag).otherwise(F.lit(None).cast("boolean"))
    return [
        (exposure_present & (F.col("drift_flagged_readings") > 0)).alias("has_drift_affected_readings"),
        F.when(exposure_present,
               F.col("drift_flagged_readings").cast("double") / F.col("total_readings").cast("double"))
        .alias("pct_readings_drift_flagged"),
        flag.alias("spoilage_risk_flag"),
    ]


def spoilage_risk(leg_metadata: DataFrame, exposure: DataFrame,
                  threshold_minutes: int = DEFAULT_RISK_MINUTES) -> DataFrame:
    """Three-valued verdict per leg: at risk when clean minutes exceed the threshold.

    Null when the leg has no clean reading (or no reading at all).  A leg
    without a known range scores false, since its minutes sum to 0.
    """
    e = exposure.withColumn("_present", F.lit(True))
    joined = leg_metadata.select("leg_id").join(e, "leg_id", "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return joined.select("leg_id", *_verdict_columns(present, threshold_minutes))


def spoilage_risk_unknown_unscoreable(leg_metadata: DataFrame, exposure: DataFrame,
                                      dim_products: DataFrame,
                                      threshold_minutes: int = DEFAULT_RISK_MINUTES) -> DataFrame:
    """As ``spoilage_risk``, but legs without a full known safe range are unscoreable."""
    e = exposure.withColumn("_present", F.lit(True))
    products = broadcast_if_small(
        dim_products.select("product_id", "safe_temp_min_c", "safe_temp_max_c"), DIMENSION_ROWS
    )
    joined = (
        leg_metadata.select("leg_id", "product_id")
        .join(products, "product_id", "left")
        .join(e, "leg_id", "left")
    )
    present = F.coalesce(F.col("_present"), F.lit(False))
    known = F.col("safe_temp_min_c").isNotNull() & F.col("safe_temp_max_c").isNotNull()
    return joined.select("leg_id", *_verdict_columns(present, threshold_minutes, known))


def leg_emissions(leg_metadata: DataFrame, dim_carriers: DataFrame) -> DataFrame:
    """Planned distance times the carrier's factor; null for an unknown carrier or factor."""
    carriers = broadcast_if_small(
        dim_carriers.select("carrier_id", "emissions_factor_kg_co2_per_km"), DIMENSION_ROWS
    )
    return leg_metadata.select("leg_id", "carrier_id", "planned_distance_km").join(
        carriers, "carrier_id", "left"
    ).select(
        "leg_id",
        (F.col("planned_distance_km") * F.col("emissions_factor_kg_co2_per_km")).alias(
            "estimated_emissions_kg"
        ),
    )


def assemble_fact(leg_metadata: DataFrame, exposure: DataFrame, dim_carriers: DataFrame,
                  threshold_minutes: int = DEFAULT_RISK_MINUTES) -> DataFrame:
    """Join leg metadata, per-leg exposure and carrier factors into the fact's 20 columns."""
    return score_legs(with_carrier_factor(leg_metadata, dim_carriers), exposure, threshold_minutes)


def with_carrier_factor(leg_metadata: DataFrame, dim_carriers: DataFrame) -> DataFrame:
    """Add the carrier's emissions factor to each leg, null for an unknown carrier."""
    carriers = broadcast_if_small(
        dim_carriers.select("carrier_id", "emissions_factor_kg_co2_per_km"), DIMENSION_ROWS
    )
    return leg_metadata.join(carriers, "carrier_id", "left")


def score_legs(legs: DataFrame, exposure: DataFrame, threshold_minutes: int = DEFAULT_RISK_MINUTES,
               how: str = "left") -> DataFrame:
    """The fact's 20 columns from legs with their carrier's factor and per-leg exposure.

    With ``how="inner"`` only legs that have an exposure row are returned.
    """
    e = exposure.withColumn("_present", F.lit(True))
    joined = legs.join(e, "leg_id", how)
    present = F.coalesce(F.col("_present"), F.lit(False))
    return joined.select(
        "leg_id", "shipment_id", "leg_sequence", "device_id", "product_id", "route_id",
        "carrier_id", "ship_date", "leg_start_ts", "leg_end_ts", "planned_distance_km",
        "is_final_leg", "has_cold_chain_break", "has_missing_metadata",
        "minutes_out_of_range", "max_temp_deviation_c",
        *_verdict_columns(present, threshold_minutes),
        (F.col("planned_distance_km") * F.col("emissions_factor_kg_co2_per_km")).alias(
            "estimated_emissions_kg"
        ),
    )


# --------------------------------------------------------------------------- fused fact plan

def leg_series_from_normalized(normalized: DataFrame, staged_legs: DataFrame,
                               staged_shipments: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Per (leg, logger) partial sums from deduplicated, Celsius readings partitioned by leg.

    Columns: reading count, clean-candidate minutes out of range and worst
    deviation (as if the logger were not drifted), the decimal sum and count
    of midpoint deviations, and whether the leg's product is known (the
    drift rule's join condition).  The join to leg context, the interval
    window and this aggregate all run inside the leg partitioning.
    """
    legs = staged_legs.select("leg_id", "shipment_id", "leg_end_ts").join(
        staged_shipments.select("shipment_id", "product_id"), "shipment_id")
    return leg_series_of_ranged_legs(normalized, with_safe_range(legs, staged_products))


def with_safe_range(legs: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Add the product's safe range to each leg, and ``product_known``: whether the master has it."""
    products = broadcast_if_small(
        staged_products.select("product_id", "safe_temp_min_c", "safe_temp_max_c")
        .withColumn("_known", F.lit(True)),
        DIMENSION_ROWS,
    )
    return legs.join(products, "product_id", "left").withColumn(
        "product_known", F.coalesce("_known", F.lit(False))).drop("_known")


def leg_series_of_ranged_legs(normalized: DataFrame, legs: DataFrame, *keep: str) -> DataFrame:
    """``leg_series_from_normalized`` for legs that already carry their safe range.

    ``keep`` names further columns of ``legs`` to return.
    """
    legs = legs.select("leg_id", "leg_end_ts", "safe_temp_min_c", "safe_temp_max_c", "product_known", *keep)
    readings = normalized.select("reading_id", "leg_id", "device_id", "reading_ts",
                                 "temperature_value_c")
    # A sort-merge join keeps the readings in their leg partitioning, so the
    # interval window and the per-(leg, logger) aggregate below need no exchange.
    per_reading = readings.join(legs.hint("merge"), "leg_id").select(
        "leg_id", "device_id", "product_known", *keep,
        _minutes_to_next().alias("minutes"),
        deviation_expr("temperature_value_c", "safe_temp_min_c", "safe_temp_max_c").alias("dev"),
        midpoint_deviation_decimal("temperature_value_c", "safe_temp_min_c", "safe_temp_max_c")
        .alias("mid_dev"),
    )
    return per_reading.groupBy("leg_id", "device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.when(F.col("dev") > 0, F.greatest(F.col("minutes"), F.lit(0))).otherwise(F.lit(0)))
        .alias("minutes_out"),
        F.max("dev").alias("max_dev"),
        F.sum("mid_dev").alias("dev_sum"),
        F.count("mid_dev").alias("dev_n"),
        F.max("product_known").alias("product_known"),
        *[F.max(name).alias(name) for name in keep],
    )


def exposure_from_series(series: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per-leg exposure from (leg, logger) rows and the set of flagged loggers.

    The flagged set is broadcast when a bounded count proves it small; the
    series then keeps its leg partitioning into the per-leg aggregate.
    Beyond the bound the join shuffles on ``device_id`` and the adaptive
    planner splits the shared-hub logger's partition.
    """
    f = broadcast_if_small(flagged.select("device_id").withColumn("_flag", F.lit(True)),
                           DEVICE_ROWS)
    return exposure_of_marked_series(series.join(f, "device_id", "left"), F.coalesce("_flag", F.lit(False)))


def exposure_of_marked_series(series: DataFrame, drifted: F.Column) -> DataFrame:
    """Per-leg exposure from (leg, logger) rows, given which rows come from drifted loggers."""
    clean = ~drifted
    return series.groupBy("leg_id").agg(
        F.sum("readings").cast("bigint").alias("total_readings"),
        F.sum(F.when(drifted, F.col("readings")).otherwise(F.lit(0))).cast("bigint")
        .alias("drift_flagged_readings"),
        F.sum(F.when(clean, F.col("readings")).otherwise(F.lit(0))).cast("bigint")
        .alias("clean_readings"),
        F.sum(F.when(clean, F.col("minutes_out")).otherwise(F.lit(0))).cast("bigint")
        .alias("minutes_out_of_range"),
        F.max(F.when(clean, F.col("max_dev"))).alias("max_temp_deviation_c"),
    )
