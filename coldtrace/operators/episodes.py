"""Unbroken runs within the readings of a leg: temperature excursions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def excursion_episodes(deviations: DataFrame) -> DataFrame:
    """When, for how long and how far each leg left its safe range: one row per unbroken excursion.

    ``deviations`` is the result of ``range_deviation`` with ``reading_ts``.
    Readings of drifted loggers and readings without a temperature are passed
    over: they neither join nor end an episode.  Too warm and too cold may
    share one.  An episode is told by how many readings inside the range stand
    before it, so one pass over a leg's readings in time order finds all.
    """
    in_time = Window.partitionBy("leg_id").orderBy("reading_ts", "reading_id")
    usable = deviations.where(
        ~F.col("is_drift_flagged") & F.col("temperature_value_c").isNotNull() & F.col("deviation_c").isNotNull())
    inside = (F.col("deviation_c") <= 0).cast("bigint")
    runs = usable.withColumn("_run", F.sum(inside).over(in_time)).where(F.col("deviation_c") > 0)
    episodes = runs.groupBy("leg_id", "_run").agg(
        F.min("reading_ts").alias("first_reading_ts"),
        F.max("reading_ts").alias("last_reading_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.greatest("minutes_until_next_reading_or_leg_end", F.lit(0))).alias("minutes_out_of_range"),
        F.max("deviation_c").alias("max_temp_deviation_c"),
    )
    number = F.row_number().over(Window.partitionBy("leg_id").orderBy("_run")).cast("bigint")
    return episodes.select("leg_id", number.alias("episode"), *episodes.columns[2:])
