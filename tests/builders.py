"""Small raw tables built by the tests, written as Parquet like the real inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from coldtrace.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    """A timestamp ``seconds`` after T0."""
    return T0 + dt.timedelta(seconds=seconds)


def minutes(m: float) -> dt.datetime:
    return at(m * 60)


PRODUCTS = [("P1", "Chilled", 2.0, 8.0), ("P2", "No upper bound", 2.0, None)]
CARRIERS = [("C1", "Carrier one", "diesel", 0.9), ("C2", "Carrier two", "electric", None)]
ROUTES = [("R1", "Here", "There", "truck", 100.0)]


def write_raw(spark, root: str, **tables) -> str:
    """Write the given raw tables (lists of tuples) under a fresh folder; others are empty."""
    folder = os.path.join(root, uuid.uuid4().hex)
    defaults = {"products": PRODUCTS, "carriers": CARRIERS, "routes": ROUTES}
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, defaults.get(name, []))
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def shipment(sid="S1", product="P1", route="R1", carrier="C1", day=dt.date(2024, 3, 1)):
    return (sid, product, route, carrier, day)


def leg(lid="L1", sid="S1", seq=1, device="D1", km=100.0, start=0.0, end=60.0,
        final=True, brk=False):
    return (lid, sid, seq, device, km, minutes(start), minutes(end), final, brk)


def reading(rid, lid="L1", device="D1", t_seconds=0.0, value=5.0, unit="C", ingest_delay=10.0):
    value = float(value) if value is not None else None
    return (rid, lid, device, at(t_seconds), at(t_seconds + ingest_delay), value, unit)


def event(eid, sid="S1", lid="L1", kind="picked_up", t_seconds=0.0, ingest_delay=60.0):
    return (eid, sid, lid, kind, at(t_seconds), at(t_seconds + ingest_delay))
