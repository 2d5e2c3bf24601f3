"""The spoilage verdict of every leg after every arrival day, in one plan.

A leg's own numbers change only on days on which readings of it arrive, so each leg
is folded once for each such day (a version), from the readings received by then.
Drift verdicts are global and change over time: the differences between a leg's
versions add up, per logger and day, to the totals on which the verdict rests.  A
leg's verdict can therefore change on the days of its versions and on those on
which one of its loggers is flagged or cleared, and only these are scored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.timecols import utc_date
from coldtrace.layers import Layers
from coldtrace.operators import cleaning, staging, star
from coldtrace.operators.sizing import DEVICE_ROWS, broadcast_if_small
from coldtrace.plans.workspace import checkpoint_root

FLAG_COLUMNS = ["arrival_date", "leg_id", "shipment_id", "route_id", "carrier_id", "minutes_out_of_range", "previous_flag"]
_END_OF_TIME = date(9999, 12, 31)


def _version_key() -> Column:
    """An id for one version of a leg; a date's text has a fixed length, so no two versions share one."""
    return F.concat(F.col("version").cast("string"), F.lit(" "), F.col("leg_id"))


def leg_versions(readings: DataFrame, ranged_legs: DataFrame) -> DataFrame:
    """The (leg, logger) sums of ``leg_series_of_ranged_legs`` for each day on which readings of the leg arrived.

    ``version`` is that day.  A reading takes part in the version of its own
    arrival day and in all later ones of its leg.
    """
    dated = staging.readings_by_leg(staging.typed_readings(readings).withColumn("_day", utc_date("ingested_at")))
    days = F.collect_set("_day").over(Window.partitionBy("leg_id"))
    known = dated.withColumn("_days", days).withColumn("version", F.explode(F.filter("_days", lambda d: d >= F.col("_day"))))
    versions = readings.select("leg_id", utc_date("ingested_at").alias("version")).distinct()
    keyed = known.withColumn("leg_id", _version_key()).drop("_day", "_days", "version")
    legs = ranged_legs.join(versions, "leg_id").withColumn("leg", F.col("leg_id")).withColumn("leg_id", _version_key())
    clean = cleaning.normalize_units(cleaning.dedup_readings(staging.readings_by_leg(keyed)))
    return star.leg_series_of_ranged_legs(clean, legs, "leg", "version").drop("leg_id").withColumnRenamed("leg", "leg_id")


def drift_periods(versions: DataFrame) -> DataFrame:
    """The days (``since``, ``until`` exclusive) during which each logger is flagged for drift."""
    by_version = Window.partitionBy("leg_id", "device_id").orderBy("version")

    def change(name: str) -> Column:
        return F.col(name) - F.coalesce(F.lag(name).over(by_version), F.lit(0))

    changes = versions.where("product_known").select(
        "device_id", "version", F.lag("readings").over(by_version).isNull().cast("bigint").alias("legs"),
        (F.coalesce("dev_sum", F.lit(0)) - F.coalesce(F.lag("dev_sum").over(by_version), F.lit(0))).alias("dev_sum"),
        change("dev_n").alias("dev_n"))
    daily = changes.groupBy("device_id", "version").agg(*(F.sum(c).alias(c) for c in ("legs", "dev_sum", "dev_n")))
    by_day = Window.partitionBy("device_id").orderBy("version")
    totals = daily.select("device_id", "version", *(F.sum(c).over(by_day).alias(c) for c in ("legs", "dev_sum", "dev_n")))
    flagged = F.coalesce((F.col("legs") >= cleaning.DEFAULT_MIN_LEGS) & cleaning.biased(cleaning.DEFAULT_MIN_BIAS_C), F.lit(False))
    verdicts = totals.withColumn("flagged", flagged)
    turns = verdicts.withColumn("_before", F.lag("flagged", 1, False).over(by_day)).where(F.col("flagged") != F.col("_before"))
    until = F.coalesce(F.lead("version").over(by_day), F.lit(_END_OF_TIME))
    return turns.select("device_id", "flagged", F.col("version").alias("since"), until.alias("until")).where("flagged").drop("flagged")


def verdict_history(versions: DataFrame, periods: DataFrame, threshold_minutes: int = star.DEFAULT_RISK_MINUTES) -> DataFrame:
    """Each leg's verdict and clean minutes on every day on which they can change.

    A row of a (leg, logger) version holds until the leg's next version.  Where its
    logger's verdict turns in between, it is scored on that day too.
    """
    next_version = F.lead("version").over(Window.partitionBy("leg_id").orderBy("version"))
    spans = versions.select("leg_id", "version").distinct().withColumn("_next", F.coalesce(next_version, F.lit(_END_OF_TIME)))
    series = versions.select("leg_id", "device_id", "version", "readings", "minutes_out").join(spans, ["leg_id", "version"])
    drifted = series.join(broadcast_if_small(periods, DEVICE_ROWS), "device_id") \
        .where((F.col("since") < F.col("_next")) & (F.col("until") > F.col("version")))
    turns = F.array(F.greatest("since", "version"), "until")
    days = drifted.select("leg_id", "version", "_next", F.explode(turns).alias("day")).where(F.col("day") < F.col("_next")) \
        .select("leg_id", "version", "day").union(spans.select("leg_id", "version", F.col("version"))).distinct()
    # all readings of the version, less those of loggers flagged on the day
    whole = series.groupBy("leg_id", "version").agg(F.sum("readings").alias("_all"), F.sum("minutes_out").alias("_minutes"))
    on_day = (F.col("since") <= F.col("day")) & (F.col("until") > F.col("day"))
    lost = days.join(drifted.drop("_next"), ["leg_id", "version"]).where(on_day).groupBy("leg_id", "day").agg(
        F.sum("readings").alias("_lost"), F.sum("minutes_out").alias("_lost_minutes"))
    scored = days.join(whole, ["leg_id", "version"]).join(lost, ["leg_id", "day"], "left")
    minutes = F.col("_minutes") - F.coalesce("_lost_minutes", F.lit(0))
    return scored.select("leg_id", "day", minutes.cast("bigint").alias("minutes_out_of_range"),
                         F.when(F.col("_all") > F.coalesce("_lost", F.lit(0)), minutes > threshold_minutes).alias("flag"))


def daily_new_risk_flags(layers: Layers, threshold_minutes: int = star.DEFAULT_RISK_MINUTES) -> DataFrame:
    """For every UTC arrival day, the legs at risk after it that were not at risk before it.

    Equals comparing a full build after each day with that of the day before,
    whether new readings, late ones or a changed drift verdict are the cause.  A leg
    that loses its flag and regains it appears again.
    """
    checkpoint_root(layers.spark)
    ranged = star.with_safe_range(layers.leg_metadata, layers.products)
    versions = leg_versions(layers.raw.sensor_readings, ranged).checkpoint()
    history = verdict_history(versions, drift_periods(versions).checkpoint(), threshold_minutes)
    before = F.lag("flag").over(Window.partitionBy("leg_id").orderBy("day"))
    new = history.withColumn("previous_flag", before).where(F.col("flag") & ~F.coalesce("previous_flag", F.lit(False)))
    return new.withColumnRenamed("day", "arrival_date").join(layers.leg_metadata, "leg_id").select(*FLAG_COLUMNS)
