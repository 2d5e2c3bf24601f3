"""Dedup and exposure against a brute-force Python version on random made-up logs."""

from __future__ import annotations

import random

import pytest

from coldtrace import jobs
from tests.builders import leg, minutes, reading, shipment, write_raw


def _brute_dedup(rows):
    """rows: (reading_id, leg, device, seconds).  Keep first and gaps of more than 60 whole s."""
    kept = []
    series = {}
    for r in rows:
        series.setdefault((r[1], r[2]), []).append(r)
    for group in series.values():
        group.sort(key=lambda r: (r[3], r[0]))
        for i, r in enumerate(group):
            if i == 0 or int(r[3] - group[i - 1][3]) > 60:
                kept.append(r[0])
    return sorted(kept)


def _brute_minutes(kept_rows, values, leg_end_min, lo=2.0, hi=8.0):
    """Clean minutes out of range for one leg (no drifted loggers)."""
    rows = sorted(kept_rows, key=lambda r: (r[3], r[0]))
    total = 0
    for i, r in enumerate(rows):
        nxt = rows[i + 1][3] if i + 1 < len(rows) else leg_end_min * 60
        mins = int((nxt - r[3]) / 60)
        v = values[r[0]]
        if v < lo or v > hi:
            total += max(mins, 0)
    return total


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dedup_and_minutes_match_brute_force(spark, tmp_path, seed):
    rnd = random.Random(seed)
    rows, values, raw = [], {}, []
    for i in range(60):
        device = rnd.choice(["D1", "D2"])
        t = rnd.choice([rnd.uniform(0, 7200), rnd.randint(0, 120) * 60.0])
        rid = f"r{i:03d}"
        v = rnd.choice([5.0, 9.5, 1.0, 8.0, 2.0])
        rows.append((rid, "L1", device, t))
        values[rid] = v
        raw.append(reading(rid, "L1", device, t_seconds=t, value=v))
        if rnd.random() < 0.2:  # an exact copy, delivered twice
            raw.append(reading(rid, "L1", device, t_seconds=t, value=v))
    d = write_raw(spark, str(tmp_path), shipments=[shipment("S1")],
                  shipment_legs=[leg("L1", end=150)], sensor_readings=raw)
    kept = sorted(r.reading_id for r in jobs.dedup_readings(spark, d).collect())
    assert kept == _brute_dedup(rows)
    kept_rows = [r for r in rows if r[0] in set(kept)]
    fact = jobs.leg_conditions(spark, d).collect()[0]
    assert fact.minutes_out_of_range == _brute_minutes(kept_rows, values, 150)
    assert minutes(150) == fact.leg_end_ts
