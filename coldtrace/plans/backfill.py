"""Corrections of shipments that arrive after the fact was built.

A leg's sums over its readings rest on its product's safe range, so a corrected
shipment changes those of its own legs only.  They are folded anew from these legs'
readings; all other legs keep the sums that the first build stored.  Drift verdicts
are global and follow from the sums, so the fact is scored from these alone, and legs
of other shipments change where a verdict does.

Every build writes its tables into a folder of its own and reads those of the build
before, so a stop leaves the earlier fact as it was.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.layers import Layers
from coldtrace.operators import cleaning, star

COMPARED = ["product_id", "route_id", "minutes_out_of_range", "spoilage_risk_flag"]
CHANGE_COLUMNS = ["leg_id", "shipment_id", *COMPARED, *(f"previous_{name}" for name in COMPARED)]


class CorrectableFact:
    """The fact over ``layers`` and given shipments, stored under ``target_dir`` build by build."""

    def __init__(self, spark: SparkSession, layers: Layers, shipments: DataFrame, target_dir: str):
        self.spark, self.layers, self.target = spark, layers, target_dir
        self.builds = 0
        self._write(shipments, star.leg_series_from_normalized(layers.normalized, layers.legs, shipments, layers.products))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.target, str(self.builds), table))

    def _write(self, shipments: DataFrame, series: DataFrame) -> None:
        """Store shipments and sums, and the fact that follows from them, as the next build."""
        folder = os.path.join(self.target, str(self.builds + 1))
        for name, table in (("shipments", shipments), ("series", series)):
            table.write.mode("overwrite").parquet(os.path.join(folder, name))
        self.builds += 1
        series = self._read("series")
        flagged = cleaning.flagged_devices(cleaning.device_drift_from_series(series.where("product_known")))
        legs = star.resolve_leg_metadata(self.layers.legs, self._read("shipments"))
        fact = star.assemble_fact(legs, star.exposure_from_series(series, flagged), self.layers.dim_carrier)
        fact.write.mode("overwrite").parquet(os.path.join(folder, "fact"))

    def fact(self) -> DataFrame:
        """The latest fact, with the columns of ``leg_conditions``."""
        return self._read("fact").select(*star.FACT_COLUMNS)

    def apply(self, corrections: DataFrame) -> DataFrame:
        """Merge corrected shipment rows by ``shipment_id`` and return the legs whose facts changed.

        Repeated corrections count once, and those that say what is stored already
        change nothing.  Per leg: its references, minutes out of range and verdict
        now, and the same before as ``previous_*``.
        """
        before, shipments, series = self.fact(), self._read("shipments"), self._read("series")
        corrected = corrections.select(*shipments.columns).subtract(shipments).checkpoint()
        if corrected.isEmpty():
            return changed_legs(before, before.limit(0))
        ids = corrected.select("shipment_id").distinct()
        merged = shipments.join(ids, "shipment_id", "left_anti").unionByName(corrected)
        legs = self.layers.legs.join(ids, "shipment_id", "left_semi")
        leg_ids = legs.select("leg_id").distinct()
        readings = self.layers.normalized.join(leg_ids, "leg_id", "left_semi")
        own = star.leg_series_from_normalized(readings, legs, corrected, self.layers.products)
        self._write(merged, series.join(leg_ids, "leg_id", "left_anti").unionByName(own))
        return changed_legs(before, self.fact())


def changed_legs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Legs of both facts that differ in a compared column; two nulls are equal."""
    previous = before.select("leg_id", *(F.col(name).alias(f"previous_{name}") for name in COMPARED))
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"previous_{name}")) for name in COMPARED))
    return after.join(previous, "leg_id").where(~same).select(*CHANGE_COLUMNS)
