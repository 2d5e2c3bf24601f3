"""Reports over the fact and the cleaned layers.

Every report groups on bounded dimension keys (route, carrier, product,
mode, day, shipment, logger) and aggregates map-side first, so a key that
holds a third of all legs still moves one partial row per task.  Exact
percentiles keep a value-to-count map per group; minutes out of range are
whole numbers bounded by leg length, so the map is bounded by the number
of distinct minute values, not by the number of legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.ratios import ratio, risk_counts
from coldtrace.functions.timecols import utc_date, whole_minutes_between
from coldtrace.operators.sizing import DIMENSION_ROWS, broadcast_if_small
from coldtrace.operators.star import UNKNOWN

SUM_DECIMAL = "decimal(38,10)"
RISK_SWEEP_MINUTES = (0, 15, 30, 45, 60, 90, 120, 180, 240)
DRIFT_SWEEP_LEGS = (1, 2, 3, 4, 5)
DRIFT_SWEEP_BIAS_C = (1.0, 1.5, 2.0, 2.5)
READING_CADENCE_MINUTES = 15


def exact_sum(c: str) -> F.Column:
    """Order-independent sum of a double column (summed as a decimal, returned as double)."""
    return F.sum(F.col(c).cast(SUM_DECIMAL)).cast("double")


def _risk_rate() -> F.Column:
    return ratio("at_risk_legs", "scoreable_legs").alias("risk_rate")


def _bigint_counts(df: DataFrame) -> DataFrame:
    for c in ("legs", "scoreable_legs", "at_risk_legs", "unscoreable_legs"):
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("bigint"))
    return df


def risk_vs_ground_truth(fact: DataFrame) -> DataFrame:
    """Legs per (known break label, verdict), null verdict as its own group."""
    return fact.groupBy("has_cold_chain_break", "spoilage_risk_flag").agg(
        F.count(F.lit(1)).cast("bigint").alias("legs")
    )


def risk_by_route_carrier(fact: DataFrame) -> DataFrame:
    """Risk counts, rate and dense rank (highest rate 1) per route and carrier.

    The rank runs over the aggregated pairs only, one row per pair, a set
    bounded by the route and carrier masters.
    """
    agg = _bigint_counts(fact.groupBy("route_id", "carrier_id").agg(*risk_counts()))
    agg = agg.withColumn("risk_rate", _risk_rate())
    rank = F.dense_rank().over(Window.orderBy(F.col("risk_rate").desc()))
    return agg.withColumn(
        "risk_rank", F.when(F.col("risk_rate").isNotNull(), rank).cast("bigint")
    ).select("route_id", "carrier_id", "legs", "scoreable_legs", "at_risk_legs",
             "unscoreable_legs", "risk_rate", "risk_rank")


def safer_carrier_alternative(fact: DataFrame, dim_carriers: DataFrame) -> DataFrame:
    """For each route and carrier, the carrier of the lowest risk rate on the route, if lower than its own.

    Ties go to the lower emissions factor, then the lower id.  Switching costs
    ``extra_emissions_kg`` over all the row's legs, negative when the safer carrier
    is also cleaner.  Legs without a known route are left out.  Legs are first added
    up per route and carrier, so the comparison sees one row for each pair.
    """
    carriers = broadcast_if_small(dim_carriers.select("carrier_id", F.col("emissions_factor_kg_co2_per_km").alias("_factor")), DIMENSION_ROWS)
    pairs = fact.where(F.col("route_id") != UNKNOWN).groupBy("route_id", "carrier_id").agg(
        *risk_counts(), exact_sum("planned_distance_km").alias("_km")
    ).withColumn("risk_rate", _risk_rate()).join(carriers, "carrier_id", "left")
    safest_first = Window.partitionBy("route_id").orderBy(
        F.asc_nulls_last("risk_rate"), F.asc_nulls_last("_factor"), "carrier_id"
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    safest = F.first(F.struct("carrier_id", "scoreable_legs", "risk_rate", "_factor")).over(safest_first)
    found = pairs.withColumn("_best", safest).withColumn("_safer", F.when(F.col("_best.risk_rate") < F.col("risk_rate"), F.col("_best")))
    return _bigint_counts(found.select(
        "route_id", "carrier_id", "scoreable_legs", "risk_rate",
        F.col("_safer.carrier_id").alias("safer_carrier_id"),
        F.col("_safer.scoreable_legs").cast("bigint").alias("safer_scoreable_legs"),
        F.col("_safer.risk_rate").alias("safer_risk_rate"),
        (F.col("_km") * (F.col("_safer._factor") - F.col("_factor"))).alias("extra_emissions_kg"),
    ))


def exposure_by_product(fact: DataFrame, dim_products: DataFrame, approximate: bool = False,
                        accuracy: int = 10_000) -> DataFrame:
    """Mean, median, 90th percentile and maximum of minutes out of range per product.

    Over scoreable legs only; every statistic is null for a product without
    one.  Exact percentiles interpolate linearly between neighbours; the
    approximate form returns observed values within ``1 / accuracy`` of the
    exact rank.
    """
    m = F.when(F.col("spoilage_risk_flag").isNotNull(), F.col("minutes_out_of_range"))
    if approximate:
        pct = F.percentile_approx(m, [0.5, 0.9], accuracy)
        median, p90 = pct[0].cast("double"), pct[1].cast("double")
    else:
        median, p90 = F.percentile(m, 0.5), F.percentile(m, 0.9)
    agg = fact.groupBy("product_id").agg(
        F.count(m).cast("bigint").alias("scoreable_legs"),
        F.avg(m).alias("mean_minutes"),
        median.alias("median_minutes"),
        p90.alias("p90_minutes"),
        F.max(m).cast("bigint").alias("max_minutes"),
    )
    names = broadcast_if_small(dim_products.select("product_id", "product_name"), DIMENSION_ROWS)
    return agg.join(names, "product_id", "left").select(
        "product_id", "product_name", "scoreable_legs", "mean_minutes", "median_minutes",
        "p90_minutes", "max_minutes",
    )


def emissions_vs_risk(fact: DataFrame, dim_routes: DataFrame) -> DataFrame:
    """Per route: risk counts and rate beside total and mean estimated emissions."""
    agg = _bigint_counts(fact.groupBy("route_id").agg(
        *risk_counts(),
        exact_sum("estimated_emissions_kg").alias("total_emissions_kg"),
        F.count("estimated_emissions_kg").alias("_n_em"),
    ))
    routes = broadcast_if_small(dim_routes.select("route_id", "transport_mode"), DIMENSION_ROWS)
    return agg.join(routes, "route_id", "left").select(
        "route_id", "transport_mode", "legs", "scoreable_legs", "at_risk_legs",
        "unscoreable_legs", _risk_rate(), "total_emissions_kg",
        ratio("total_emissions_kg", "_n_em").alias("mean_emissions_kg"),
    )


def risk_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day: legs shipped, risk counts and rate; empty days have zeros."""
    daily = fact.groupBy(F.col("ship_date").alias("date_day")).agg(*risk_counts())
    days = calendar.select("date_day").join(daily, "date_day", "left")
    zero = F.lit(0).cast("bigint")
    return days.select(
        "date_day",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("legs", "scoreable_legs", "at_risk_legs", "unscoreable_legs")],
        _risk_rate(),
    )


def mode_tradeoff(fact: DataFrame, dim_routes: DataFrame) -> DataFrame:
    """Per transport mode as stored: risk counts and rate beside emissions per planned km."""
    routes = broadcast_if_small(dim_routes.select("route_id", "transport_mode"), DIMENSION_ROWS)
    has_em = F.col("estimated_emissions_kg").isNotNull()
    agg = _bigint_counts(fact.join(routes, "route_id", "left").groupBy("transport_mode").agg(
        *risk_counts(),
        exact_sum("estimated_emissions_kg").alias("total_emissions_kg"),
        F.sum(F.when(has_em, F.col("planned_distance_km").cast(SUM_DECIMAL))).cast("double")
        .alias("_km"),
    ))
    return agg.select(
        "transport_mode", "legs", "scoreable_legs", "at_risk_legs", "unscoreable_legs",
        _risk_rate(), "total_emissions_kg",
        ratio("total_emissions_kg", "_km").alias("emissions_per_km"),
    )


def shipment_risk_rollup(fact: DataFrame) -> DataFrame:
    """Per shipment: legs, scoreable and at-risk legs, verdict, exposure and emissions."""
    agg = _bigint_counts(fact.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count("spoilage_risk_flag").alias("scoreable_legs"),
        F.count_if(F.col("spoilage_risk_flag")).alias("at_risk_legs"),
        F.sum("minutes_out_of_range").cast("bigint").alias("minutes_out_of_range"),
        F.max("max_temp_deviation_c").alias("max_temp_deviation_c"),
        exact_sum("estimated_emissions_kg").alias("estimated_emissions_kg"),
    ))
    at_risk = (
        F.when(F.col("at_risk_legs") > 0, F.lit(True))
        .when(F.col("scoreable_legs") == 0, F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )
    return agg.select("shipment_id", "legs", "scoreable_legs", "at_risk_legs",
                      at_risk.alias("is_at_risk"), "minutes_out_of_range",
                      "max_temp_deviation_c", "estimated_emissions_kg")


def risk_threshold_sweep(fact: DataFrame, thresholds=RISK_SWEEP_MINUTES) -> DataFrame:
    """At-risk, safe and unscoreable legs for each minute threshold, in one pass over the fact.

    The verdict depends on the threshold only through ``minutes > T`` on
    scoreable legs, so every threshold is one conditional count.
    """
    scoreable = F.col("spoilage_risk_flag").isNotNull()
    m = F.col("minutes_out_of_range")
    aggs = [F.count_if(~scoreable).alias("unscoreable")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(scoreable & (m > t)).alias(f"r{i}"),
                 F.count_if(scoreable & ~(m > t)).alias(f"s{i}")]
    row = fact.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).cast("bigint").alias("threshold_minutes"),
                 F.col(f"r{i}").cast("bigint").alias("at_risk_legs"),
                 F.col(f"s{i}").cast("bigint").alias("safe_legs"),
                 F.col("unscoreable").cast("bigint").alias("unscoreable_legs"))
        for i, t in enumerate(thresholds)
    ]))
    return row.select(stacked.alias("r")).select("r.*")


def break_threshold_fit(fact: DataFrame, max_threshold: int = 1440) -> DataFrame:
    """The minute threshold whose ``minutes > T`` verdict best recovers the break labels (F1).

    Scoreable legs are folded to a histogram of minutes (capped just above
    the largest threshold) by label; cumulative sums over that bounded
    histogram give the confusion counts of every threshold at once.  Ties
    go to the smallest threshold.
    """
    spark = fact.sparkSession
    cap = max_threshold + 1
    scored = fact.filter(F.col("spoilage_risk_flag").isNotNull())
    k = F.least(F.greatest(F.col("minutes_out_of_range"), F.lit(0)), F.lit(cap))
    hist = scored.groupBy(k.alias("k")).agg(
        F.count_if(F.col("has_cold_chain_break")).alias("pos"),
        F.count_if(~F.col("has_cold_chain_break")).alias("neg"),
    )
    grid = spark.range(0, cap + 1).select(F.col("id").alias("k"), F.lit(0).alias("pos"),
                                          F.lit(0).alias("neg"))
    dense = hist.unionByName(grid).groupBy("k").agg(F.sum("pos").alias("pos"),
                                                    F.sum("neg").alias("neg"))
    tail = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(F.lit(1))
    cum = dense.select(
        "k",
        F.sum("pos").over(tail).alias("tp"), F.sum("neg").over(tail).alias("fp"),
        F.sum("pos").over(whole).alias("p"), F.sum("neg").over(whole).alias("n"),
    ).filter(F.col("k") >= 1)
    fit = cum.select(
        (F.col("k") - 1).cast("bigint").alias("threshold_minutes"),
        F.col("tp").cast("bigint").alias("true_positives"),
        F.col("fp").cast("bigint").alias("false_positives"),
        (F.col("p") - F.col("tp")).cast("bigint").alias("false_negatives"),
        (F.col("n") - F.col("fp")).cast("bigint").alias("true_negatives"),
    )
    f1 = ratio(2 * F.col("true_positives"),
               2 * F.col("true_positives") + F.col("false_positives") + F.col("false_negatives"))
    best = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("threshold_minutes").asc())
    return (
        fit.withColumn("f1", f1)
        .withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .drop("_r")
    )


def drift_threshold_sensitivity(device_stats: DataFrame, staged_readings: DataFrame,
                                legs_grid=DRIFT_SWEEP_LEGS, bias_grid=DRIFT_SWEEP_BIAS_C) -> DataFrame:
    """Flagged loggers and their staged readings under alternative drift thresholds.

    ``device_stats`` holds ``device_id``, ``legs_observed`` and the exact
    (unrounded) mean.  Readings are counted per logger map-side first, so
    the shared hub logger sends one partial count per task.
    """
    per_device = staged_readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    stats = device_stats.select("device_id", "legs_observed", "mean_deviation_exact").join(
        per_device, "device_id", "left"
    )
    legs, mean = F.col("legs_observed"), F.abs(F.col("mean_deviation_exact"))
    aggs, cells = [], []
    for i, ml in enumerate(legs_grid):
        for j, mb in enumerate(bias_grid):
            hit = (legs >= ml) & (mean >= F.lit(mb))
            hit = F.coalesce(hit, F.lit(False))
            aggs += [F.count_if(hit).alias(f"d{i}_{j}"),
                     F.coalesce(F.sum(F.when(hit, F.col("readings"))), F.lit(0)).alias(f"r{i}_{j}")]
            cells.append(F.struct(F.lit(ml).cast("bigint").alias("min_legs"),
                                  F.lit(mb).cast("double").alias("min_bias_c"),
                                  F.col(f"d{i}_{j}").cast("bigint").alias("flagged_devices"),
                                  F.col(f"r{i}_{j}").cast("bigint").alias("flagged_readings")))
    return stats.agg(*aggs).select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def shipment_status(sequenced: DataFrame) -> DataFrame:
    """Per shipment: event count, latest event by sequence, and delivery state."""
    delivered = F.col("event_type") == F.lit("delivered")
    last = F.max_by(F.struct("event_id", "event_type", "event_ts"), F.col("event_sequence"))
    agg = sequenced.groupBy("shipment_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        last.alias("_last"),
        F.coalesce(F.max(delivered), F.lit(False)).alias("is_delivered"),
        F.min(F.when(delivered, F.col("event_ts"))).alias("delivered_ts"),
    )
    return agg.select(
        "shipment_id", "events",
        F.col("_last.event_id").alias("last_event_id"),
        F.col("_last.event_type").alias("last_event_type"),
        F.col("_last.event_ts").alias("last_event_ts"),
        "is_delivered", "delivered_ts",
    )


def late_delivery_events(staged_events: DataFrame, deduped: DataFrame) -> DataFrame:
    """Deliveries received before some of their final leg's readings measured up to them.

    An equi-join on ``leg_id`` pairs each delivery with the readings of its
    own leg only (one delivery per leg, readings bounded by leg length).
    """
    deliveries = staged_events.filter(
        (F.col("event_type") == F.lit("delivered")) & F.col("leg_id").isNotNull()
    ).select("event_id", "shipment_id", "leg_id", "event_ts",
             F.col("ingested_at").alias("ingested_at"))
    readings = deduped.select("leg_id", "reading_ts", F.col("ingested_at").alias("r_ingested_at"))
    late = deliveries.join(readings, "leg_id").filter(
        (F.col("reading_ts") <= F.col("event_ts")) & (F.col("r_ingested_at") > F.col("ingested_at"))
    )
    return late.groupBy("event_id", "shipment_id", "leg_id", "event_ts", "ingested_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings_after")
    )


def expected_readings(start: str = "leg_start_ts", end: str = "leg_end_ts",
                      cadence_minutes: int = READING_CADENCE_MINUTES) -> F.Column:
    """``floor(leg duration / cadence) + 1``."""
    micros = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return (F.floor(micros / F.lit(cadence_minutes * 60_000_000)) + 1).cast("bigint")


def leg_reading_gaps(leg_metadata: DataFrame, deduped: DataFrame) -> DataFrame:
    """Per leg: expected and received readings, missing count and longest gap in minutes."""
    w = Window.partitionBy("leg_id").orderBy("reading_ts", "reading_id")
    gaps = deduped.select(
        "leg_id",
        whole_minutes_between(F.lag("reading_ts").over(w), F.col("reading_ts")).alias("gap"),
    ).groupBy("leg_id").agg(
        F.count(F.lit(1)).alias("received_readings"), F.max("gap").alias("longest_gap_minutes")
    )
    legs = leg_metadata.select("leg_id", expected_readings().alias("expected_readings"))
    received = F.coalesce(F.col("received_readings"), F.lit(0)).cast("bigint")
    return legs.join(gaps, "leg_id", "left").select(
        "leg_id", "expected_readings", received.alias("received_readings"),
        F.greatest(F.col("expected_readings") - received, F.lit(0)).cast("bigint")
        .alias("missing_readings"),
        F.col("longest_gap_minutes").cast("bigint").alias("longest_gap_minutes"),
    )


def quality_summary(raw, staged_readings: DataFrame, staged_legs: DataFrame,
                    deduped: DataFrame, drift: DataFrame) -> DataFrame:
    """Table volumes and counts of each injected data problem: one (metric, value) row each."""
    from coldtrace.sources.schemas import RAW_TABLES

    volumes = [raw[t].agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(t).alias("metric"), F.col("value").cast("bigint").alias("value")) for t in RAW_TABLES]
    shipments = raw["shipments"].filter(F.col("shipment_id").isNotNull()).groupBy(
        "shipment_id").agg(F.max(F.col("product_id").isNull()).alias("np"),
                           F.max(F.col("route_id").isNull()).alias("nr")).agg(
        F.count_if(F.col("np")).alias("p"), F.count_if(F.col("nr")).alias("r"),
    ).select(F.explode(F.array(
        F.struct(F.lit("shipments_missing_product_ref").alias("metric"),
                 F.col("p").cast("bigint").alias("value")),
        F.struct(F.lit("shipments_missing_route_ref").alias("metric"),
                 F.col("r").cast("bigint").alias("value")),
    )).alias("m")).select("m.*")
    early = raw["shipment_events"].filter(
        (F.col("event_type") == F.lit("delivered")) & (F.col("ingested_at") < F.col("event_ts"))
    ).agg(F.count_distinct("shipment_id").alias("value")).select(
        F.lit("shipments_with_out_of_sequence_delivery").alias("metric"),
        F.col("value").cast("bigint").alias("value"))
    received = deduped.groupBy("leg_id").agg(F.count(F.lit(1)).alias("received"))
    dropped = staged_legs.select("leg_id", expected_readings().alias("expected")).join(
        received, "leg_id", "left"
    ).agg(F.sum(F.greatest(F.col("expected") - F.coalesce(F.col("received"), F.lit(0)), F.lit(0)))
          .alias("value")).select(F.lit("readings_dropped").alias("metric"),
                                  F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))
    # Staged readings are counted once per logger; both remaining numbers follow from those counts.
    n = F.count(F.lit(1))
    per_logger = staged_readings.groupBy("device_id").agg(n.alias("staged"), n.alias("surplus")).unionByName(
        deduped.groupBy("device_id").agg(F.lit(0).cast("bigint").alias("staged"), (-n).alias("surplus")))
    flagged = drift.filter(F.col("is_drift_flagged")).select("device_id", F.lit(True).alias("_flagged"))
    readings = per_logger.join(flagged, "device_id", "left").agg(
        F.coalesce(F.sum("surplus"), F.lit(0)).alias("duplicate_readings"),
        F.coalesce(F.sum(F.when(F.col("_flagged"), F.col("staged"))), F.lit(0)).alias("readings_from_drifted_devices"),
    ).unpivot([], ["duplicate_readings", "readings_from_drifted_devices"], "metric", "value")
    out = volumes + [shipments, early, dropped, readings]
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def device_failure_trend(series_by_leg: DataFrame, legs: DataFrame, drift: DataFrame,
                         window_days: int = 7, warn_bias_c: float = 1.0,
                         min_legs: int = 3, min_bias_c: float = 1.5) -> DataFrame:
    """Early warning of loggers drifting before the cumulative drift rule flags them.

    Per logger and UTC day of leg start, midpoint-deviation sums are folded
    map-side (so the shared hub logger is split across tasks); each logger
    then has at most one row per calendar day.  Over those days the
    cumulative rule (``min_legs`` legs and ``|mean| >= min_bias_c``) gives the
    first day the logger would be flagged, and a trailing ``window_days``
    mean at or above ``warn_bias_c`` in absolute value gives the first
    warning day.  One row per logger warned before (or without) being
    flagged: the first warning day, the trailing mean then, the first
    flag day if any, the lead in days, and the logger's current verdict.
    """
    day = legs.select("leg_id", utc_date("leg_start_ts").alias("day"))
    daily = series_by_leg.join(day, "leg_id").groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("dev_sum").alias("dev_sum"),
        F.sum("dev_n").alias("dev_n"),
    )
    upto = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    trailing = (Window.partitionBy("device_id").orderBy(F.unix_date("day"))
                .rangeBetween(-(window_days - 1), 0))
    cum_legs = F.sum("legs").over(upto)
    cum_mean = F.sum("dev_sum").over(upto) / F.sum("dev_n").over(upto)
    trail_mean = F.sum("dev_sum").over(trailing) / F.sum("dev_n").over(trailing)
    marked = daily.select(
        "device_id", "day",
        F.coalesce((cum_legs >= min_legs) & (F.abs(cum_mean) >= F.lit(min_bias_c)), F.lit(False))
        .alias("flagged_by_now"),
        trail_mean.alias("trailing_mean"),
    )
    marked = marked.withColumn("flagged_before", F.max("flagged_by_now").over(upto))
    warn = ~F.col("flagged_before") & (F.abs(F.col("trailing_mean")) >= F.lit(warn_bias_c))
    per_device = marked.groupBy("device_id").agg(
        F.min(F.when(warn, F.col("day"))).alias("first_warning_day"),
        F.min_by(F.col("trailing_mean"), F.when(warn, F.col("day"))).alias("_mean_at_warning"),
        F.min(F.when(F.col("flagged_by_now"), F.col("day"))).alias("first_flag_day"),
    ).filter(F.col("first_warning_day").isNotNull())
    verdict = drift.select("device_id", F.coalesce("is_drift_flagged", F.lit(False))
                           .alias("is_drift_flagged"))
    return per_device.join(verdict, "device_id", "left").select(
        "device_id", "first_warning_day",
        F.round(F.col("_mean_at_warning"), 2).cast("double").alias("trailing_mean_deviation_c"),
        "first_flag_day",
        F.datediff("first_flag_day", "first_warning_day").cast("bigint").alias("warning_lead_days"),
        F.coalesce("is_drift_flagged", F.lit(False)).alias("is_drift_flagged"),
    )
