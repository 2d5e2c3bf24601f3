"""Excursions, reading gaps by logger and daily risk flags, against hand-worked rows and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from coldtrace import jobs
from coldtrace.layers import Layers
from coldtrace.operators.coverage import leg_reading_gaps_by_logger
from coldtrace.plans.risk_history import daily_new_risk_flags
from coldtrace.plans.run_summary import newly_at_risk
from tests.builders import at, leg, minutes, reading, shipment, write_raw


def test_excursions_pass_over_drifted_loggers_and_missing_temperatures(spark, tmp_path):
    # safe from 2 to 8 degrees; D9 reads 9 on three legs, so it counts as drifted
    legs = [leg("L1"), *(leg(f"L{i}", seq=i, device="D9") for i in (2, 3, 4))]
    rows = [(0, 5.0), (10, 9.0), (20, 1.0), (30, None), (35, 9.5), (40, 8.0), (50, 2.0), (55, 8.25), (70, 8.5)]
    readings = [reading(f"r{i}", t_seconds=60 * t, value=v) for i, (t, v) in enumerate(rows)]
    readings += [reading(f"d{i}", f"L{i}", "D9", value=9.0) for i in (2, 3, 4)]
    readings.append(reading("d1", "L1", "D9", t_seconds=37 * 60, value=5.0))
    raw = write_raw(spark, str(tmp_path), shipments=[shipment()], shipment_legs=legs, sensor_readings=readings)
    got = sorted(map(tuple, jobs.excursion_episodes(spark, raw).collect()))
    assert got == [
        # 10 to 20, 20 to 30 and 35 to 37 minutes; the reading without a value does not part them
        ("L1", 1, minutes(10), minutes(35), 3, 22, 1.5),
        # 55 to 70; what lies after the leg's end adds nothing
        ("L1", 2, minutes(55), minutes(70), 2, 15, 0.5),
    ]


def test_excursion_minutes_add_up_to_the_exposure(spark, sf001):
    total = Counter()
    for r in jobs.excursion_episodes(spark, sf001).collect():
        total[r.leg_id] += r.minutes_out_of_range
    assert total and total == Counter({r.leg_id: r.minutes_out_of_range for r in jobs.leg_exposure(spark, sf001).collect()
                                       if r.minutes_out_of_range or r.leg_id in total})


def _owners(legs: list[tuple], readings: list[tuple]) -> dict:
    """Expected and received readings per leg and logger, by comparing every expected time with every reading."""
    found = {}
    for leg_id, own, start, end in legs:
        mine = [r for r in readings if r[0] == leg_id]
        for _, device, _, _ in mine:
            found.setdefault((leg_id, device), [0, 0])[1] += 1
        due = start
        while due <= end:
            nearest = min(mine, key=lambda r: (abs(r[3] - due), r[3], r[2]), default=(None, own))
            found.setdefault((leg_id, nearest[1]), [0, 0])[0] += 1
            due += dt.timedelta(minutes=15)
    return {key: tuple(counts) for key, counts in found.items()}


def test_gaps_are_charged_to_the_logger_of_the_nearest_reading(spark):
    rng = random.Random(8)
    legs, readings = [], []
    for i in range(60):
        legs.append((f"L{i}", "own", minutes(rng.choice((0, 7))), minutes(rng.choice((-30, 0, 60, 200)))))
        for k in range(rng.choice((0, 1, 2, 5, 12))):
            # multiples of 7.5 minutes make many ties, also between readings at one instant
            when = minutes(7.5 * rng.randint(-4, 30)) + dt.timedelta(microseconds=rng.choice((0, 0, 0, 1)))
            readings.append((f"L{i}", rng.choice("ABC"), f"r{rng.randint(0, 99):02}-{k}", when))
    readings.append(("no such leg", "A", "r", at(0)))
    got = leg_reading_gaps_by_logger(
        spark.createDataFrame(legs, "leg_id string, device_id string, leg_start_ts timestamp, leg_end_ts timestamp"),
        spark.createDataFrame(readings, "leg_id string, device_id string, reading_id string, reading_ts timestamp")).collect()
    assert {(r.leg_id, r.device_id): (r.expected_readings, r.received_readings) for r in got} == _owners(legs, readings)
    assert all(r.missing_readings == max(0, r.expected_readings - r.received_readings) for r in got)


def test_daily_flags_equal_a_full_build_after_every_day(spark, tmp_path):
    rng = random.Random(21)
    days = 5
    shipments = [shipment(f"S{i}", product=rng.choice(("P1", "P1", None))) for i in range(4)]
    legs = [leg(f"L{i}", f"S{i % 4}", i // 4 + 1, rng.choice(("D1", "D2", "D3")), end=300) for i in range(12)]
    readings = []
    for i in range(12):
        for k in range(14):
            # readings arrive over several days in any order; D1 is far too warm on some days and too cold on others
            day = rng.randrange(days)
            device = rng.choice((legs[i][3], legs[i][3], "D1"))
            value = {"D1": (11.0, -3.0, 14.0, -9.0, 12.0)[day]}.get(device, rng.choice((5.0, 5.0, 9.0)))
            readings.append(reading(f"r{i}-{k}", f"L{i}", device, 60 * rng.randrange(300), value, "C", 86400.0 * day + 18000))
    # D4 finds L12 too warm on the first day, counts as drifted on the second, and is cleared on the third
    legs += [leg(f"L{i}", "S0", i, "D4", end=300) for i in (12, 13, 14)]
    for lid, t, value, day in (("L12", 0, 9.0, 0), ("L12", 60, 5.0, 0), ("L13", 0, 20.0, 1), ("L14", 0, 20.0, 1), ("L13", 60, -12.0, 2), ("L14", 60, -12.0, 2)):
        readings.append(reading(f"{lid}-{t}", lid, "D4", 60 * t, value, "C", 86400.0 * day + 18000))
    shipments[0] = shipment("S0")
    raw = write_raw(spark, str(tmp_path), shipments=shipments, shipment_legs=legs, sensor_readings=readings)

    layers = Layers(spark, raw)
    expected = []
    before = None
    for day in range(days):
        upto = layers.raw.sensor_readings.where(f"ingested_at < timestamp '{at(86400 * (day + 1)).isoformat()}Z'")
        after = Layers(spark, raw, layers.raw.with_tables(sensor_readings=upto)).leg_conditions.checkpoint()
        before = after.limit(0) if before is None else before
        expected += [(at(86400 * day).date(), *r) for r in newly_at_risk(before, after).collect()]
        before = after
    got = sorted(map(tuple, daily_new_risk_flags(layers).collect()), key=str)
    assert got == sorted(expected, key=str)
    assert Counter(row[1] for row in got)["L12"] == 2
    assert {row[-1] for row in got} == {None, False}
