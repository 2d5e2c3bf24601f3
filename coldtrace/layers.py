"""The staged and cleaned layers of one raw location, built lazily.

``Layers`` is a small memo of DataFrames (plans, not data): each model is
defined once and reused by every job that reads it, so a job that needs
the staged legs twice plans them once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import cleaning, staging, star
from coldtrace.sources.raw import RawTables


class Layers:
    """Staging, cleaning and star models over the raw tables at ``location``."""

    def __init__(self, spark: SparkSession, location: str, raw: RawTables | None = None):
        self.spark = spark
        self.location = location
        self.raw = raw if raw is not None else RawTables(spark, location)

    # staging
    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.raw.products)

    @cached_property
    def carriers(self) -> DataFrame:
        return staging.stage_carriers(self.raw.carriers)

    @cached_property
    def routes(self) -> DataFrame:
        return staging.stage_routes(self.raw.routes)

    @cached_property
    def shipments(self) -> DataFrame:
        return staging.stage_shipments(self.raw.shipments)

    @cached_property
    def legs(self) -> DataFrame:
        return staging.stage_legs(self.raw.shipment_legs)

    @cached_property
    def readings(self) -> DataFrame:
        return staging.stage_readings(self.raw.sensor_readings)

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_events(self.raw.shipment_events)

    def materialize_readings(self) -> "Layers":
        """Checkpoint the deduplicated readings once, for jobs that read many models.

        Every model over readings (normalized, flagged, the series, and
        through them drift, exposure and the fact) then derives from that
        one copy instead of re-reading and re-shuffling the raw readings.
        Call it before any of those models is first used.
        """
        from coldtrace.plans.workspace import checkpoint_root

        checkpoint_root(self.spark)
        self.__dict__["deduped"] = self.deduped.checkpoint()
        return self

    # cleaning
    @cached_property
    def deduped(self) -> DataFrame:
        return cleaning.dedup_readings(
            staging.readings_by_leg(staging.typed_readings(self.raw.sensor_readings)))

    @cached_property
    def normalized(self) -> DataFrame:
        return cleaning.normalize_units(self.deduped)

    @cached_property
    def drift(self) -> DataFrame:
        """Per-logger drift verdicts, from the checkpointed (leg, logger) series."""
        return self.drift_stats.drop("mean_deviation_exact")

    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.flag_drifted_readings(self.normalized, self.drift)

    @cached_property
    def sequenced(self) -> DataFrame:
        return cleaning.sequence_events(self.events)

    # star
    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.products)

    @cached_property
    def dim_route(self) -> DataFrame:
        return star.dim_route(self.routes)

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return star.dim_carrier(self.carriers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.shipments, self.legs)

    @cached_property
    def leg_metadata(self) -> DataFrame:
        return star.resolve_leg_metadata(self.legs, self.shipments)

    @cached_property
    def intervals(self) -> DataFrame:
        return star.reading_intervals(self.flagged, self.leg_metadata, self.dim_product)

    @cached_property
    def deviations(self) -> DataFrame:
        return star.range_deviation(self.intervals)

    @cached_property
    def exposure(self) -> DataFrame:
        """Per-leg exposure from the shared (leg, logger) series and the flagged loggers.

        Equal to ``exposure_stepwise`` (the same rules applied reading by
        reading) but it reads the readings once and never joins each reading
        to a logger verdict.
        """
        return star.exposure_from_series(self.series, cleaning.flagged_devices(self.drift_stats))

    @cached_property
    def exposure_stepwise(self) -> DataFrame:
        """Per-leg exposure from the per-reading steps (intervals, then deviations)."""
        return star.leg_exposure(self.deviations)

    @cached_property
    def series(self) -> DataFrame:
        """One row per (leg, logger): partial sums the fact and the drift rule share.

        Checkpointed into the session's checkpoint folder on first use, so
        every job over this layer set reads and shuffles the readings once.
        """
        from coldtrace.plans.workspace import checkpoint_root

        checkpoint_root(self.spark)
        return star.leg_series_from_normalized(self.normalized, self.legs, self.shipments,
                                               self.products).checkpoint()

    @cached_property
    def drift_stats(self) -> DataFrame:
        """Drift verdicts with the exact (unrounded) mean kept, from the shared series."""
        from pyspark.sql import functions as F

        return cleaning.device_drift_from_series(self.series.filter(F.col("product_known")))

    def fact(self, threshold_minutes: int = star.DEFAULT_RISK_MINUTES) -> DataFrame:
        """The leg-grain fact, built with the volume-oriented plan."""
        return star.assemble_fact(self.leg_metadata, self.exposure, self.dim_carrier,
                                  threshold_minutes)

    @cached_property
    def leg_conditions(self) -> DataFrame:
        return self.fact()
