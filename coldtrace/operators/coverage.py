"""Expected against received readings, charged to the logger that should have sent them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.operators.reports import READING_CADENCE_MINUTES


def _floor_div(number: Column, by: int) -> Column:
    """``number / by`` rounded down, in whole numbers."""
    return F.floor((number - F.pmod(number, F.lit(by))) / by)


def leg_reading_gaps_by_logger(leg_metadata: DataFrame, deduped: DataFrame,
                               cadence_minutes: int = READING_CADENCE_MINUTES) -> DataFrame:
    """Per leg and logger: expected, received and missing readings.

    A reading is expected at the leg's start and every ``cadence_minutes`` after
    it, up to its end.  Each such time belongs to the logger of the nearest
    reading; ties go to the earlier one, then to the lower ``reading_id``.  So a
    reading owns the times between the midpoints to its neighbours, and how many
    those are follows by division: no time is ever written out or joined.  In a
    leg without readings all times belong to the leg's own logger.
    """
    step = cadence_minutes * 60_000_000
    start, end = F.unix_micros("leg_start_ts"), F.unix_micros("leg_end_ts")
    times = F.greatest(_floor_div(end - start, step) + 1, F.lit(0)).cast("bigint")
    legs = leg_metadata.select("leg_id", F.col("device_id").alias("_own_device"), start.alias("_start"), times.alias("_times"))

    in_time = Window.partitionBy("leg_id").orderBy("_at", "reading_id")
    readings = deduped.select("leg_id", "device_id", "reading_id", F.unix_micros("reading_ts").alias("_at")) \
        .join(legs.drop("_own_device").hint("merge"), "leg_id") \
        .withColumn("_first", ~F.col("_at").eqNullSafe(F.lag("_at").over(in_time)))
    # of readings at the same instant only the first owns times, so its neighbours are those of its kind
    others = Window.partitionBy("leg_id", "_first").orderBy("_at", "reading_id")

    def times_upto(neighbour: Column) -> Column:
        """How many expected times lie at or before the midpoint to a neighbour."""
        twice = F.col("_at") + neighbour - 2 * F.col("_start")
        return F.least(F.greatest(_floor_div(twice, 2 * step) + 1, F.lit(0)), F.col("_times"))

    before = F.coalesce(times_upto(F.lag("_at").over(others)), F.lit(0))
    upto = F.when(F.lead("_at").over(others).isNull(), F.col("_times")).otherwise(times_upto(F.lead("_at").over(others)))
    owned = readings.select("leg_id", "device_id", F.when(F.col("_first"), upto - before).otherwise(0).alias("_owned"))
    per_logger = owned.groupBy("leg_id", "device_id").agg(F.sum("_owned").alias("_expected"), F.count(F.lit(1)).alias("_received"))

    expected, received = F.coalesce("_expected", "_times"), F.coalesce("_received", F.lit(0))
    return legs.join(per_logger, "leg_id", "left").where((expected > 0) | (received > 0)).select(
        "leg_id",
        F.coalesce("device_id", "_own_device").alias("device_id"),
        expected.cast("bigint").alias("expected_readings"),
        received.cast("bigint").alias("received_readings"),
        F.greatest(expected - received, F.lit(0)).cast("bigint").alias("missing_readings"),
    )
