"""Staging: typed projections of the raw tables with exact copies collapsed.

Each function keeps every distinct row and a fixed column list.  Text is
kept as received (no trimming or case change); the only value change is
that a NaN reading value becomes null.  ``dropDuplicates`` runs a map-side
partial aggregate before its shuffle, so even a huge group of identical
copies is collapsed inside each input task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldtrace.functions.temperature import nan_to_null
from coldtrace.operators.sizing import repartition_by_size
from coldtrace.sources.schemas import RAW_SCHEMAS


def _columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields]


def stage_products(products: DataFrame) -> DataFrame:
    """Product master: id, name and inclusive safe range in Celsius."""
    return products.select(*_columns("products")).dropDuplicates()


def stage_carriers(carriers: DataFrame) -> DataFrame:
    """Carrier master: id, name, fuel type and emissions factor."""
    return carriers.select(*_columns("carriers")).dropDuplicates()


def stage_routes(routes: DataFrame) -> DataFrame:
    """Route metadata: id, origin, destination, mode and distance."""
    return routes.select(*_columns("routes")).dropDuplicates()


def stage_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with their product, route and carrier references and ship date."""
    return shipments.select(*_columns("shipments")).dropDuplicates()


def stage_legs(shipment_legs: DataFrame) -> DataFrame:
    """Shipment legs with logger, distance, times and flags."""
    return shipment_legs.select(*_columns("shipment_legs")).dropDuplicates()


def typed_readings(sensor_readings: DataFrame) -> DataFrame:
    """Sensor readings with NaN values as null, exact copies still in place.

    Duplicate removal drops exact copies by itself (they follow each other
    with a gap of 0 s), so it reads these rows and saves a shuffle.
    """
    return sensor_readings.select(*_columns("sensor_readings")).withColumn(
        "temperature_value", nan_to_null("temperature_value"))


def stage_readings(sensor_readings: DataFrame) -> DataFrame:
    """Sensor readings with measurement and arrival times; NaN values become null."""
    return typed_readings(sensor_readings).dropDuplicates()


def stage_events(shipment_events: DataFrame) -> DataFrame:
    """Shipment lifecycle events with event and arrival times."""
    return shipment_events.select(*_columns("shipment_events")).dropDuplicates()


STAGERS = {
    "products": stage_products,
    "carriers": stage_carriers,
    "routes": stage_routes,
    "shipments": stage_shipments,
    "shipment_legs": stage_legs,
    "sensor_readings": stage_readings,
    "shipment_events": stage_events,
}


def readings_by_leg(staged_readings: DataFrame) -> DataFrame:
    """Hash-partition staged readings by ``leg_id``.

    Every later step over readings (the dedup window per leg and logger, the
    interval window per leg, joins to leg metadata and per-leg aggregates)
    is clustered on ``leg_id``, so this one exchange serves all of them.  A
    leg's readings are bounded by its duration and the logger cadence, so
    the key cannot grow hot the way a logger or a product can.  Large tables
    get more partitions, so that the sorts of these steps keep to their memory.
    """
    return repartition_by_size(staged_readings, "leg_id")
