"""CSV round trips, ingest replacement and failure, schema naming and publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from coldtrace.layers import Layers
from coldtrace.plans import publish
from coldtrace.sources.raw import scan_raw
from coldtrace.sources.schemas import RAW_SCHEMAS
from tests.builders import write_raw


def _odd_readings(spark):
    # Made-up rows with awkward values: blanks, quotes, commas, non-ASCII, NaN, nulls.
    rows = [
        ("r1", "L1", "DEV ü", dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
         dt.datetime(2024, 1, 1, 0, 0, 1, 1), float("nan"), "F"),
        ("r2", "  L2  ", 'quote "q", comma', dt.datetime(2024, 1, 1, 0, 0, 0, 999999), None, None, ""),
        ("r2", "  L2  ", 'quote "q", comma', dt.datetime(2024, 1, 1, 0, 0, 0, 999999), None, None, ""),
        ("x" * 66, None, "é", dt.datetime(2024, 1, 1, 23, 59, 59, 1), None, -0.5, "c "),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["sensor_readings"])


def _canon(rows):
    out = []
    for r in rows:
        out.append(tuple("NaN" if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=str)


@pytest.mark.parametrize("target,base,layer,expected", [
    ("dev", "analytics", "silver", "silver"),
    ("dev", "analytics", " gold ", "gold"),
    ("ci", "pr_42", "silver", "pr_42_silver"),
    ("prod", "analytics", None, "analytics"),
])
def test_schema_names(target, base, layer, expected):
    assert publish.schema_name(target, base, layer) == expected


def test_publish_isolates_targets(spark, tmp_path, sf001):
    lay = Layers(spark, sf001)
    wh = os.path.join(str(tmp_path), "wh")
    rows = publish.publish_layers(spark, lay, "ci", "pr_7", wh).collect()
    assert len(rows) == 17
    assert {r.materialization for r in rows if r.layer == "gold"} == {"table"}
    assert {r.schema_name for r in rows if r.layer == "silver"} == {"pr_7_silver"}
    n = publish.read_published(spark, "ci", "pr_7", "leg_conditions").count()
    assert n == lay.leg_conditions.count()
    # a second publish replaces rather than appends
    publish.publish_layers(spark, lay, "ci", "pr_7", wh)
    assert publish.read_published(spark, "ci", "pr_7", "leg_conditions").count() == n
    counts = {r.relation: r.rows for r in publish.published_row_counts(spark, "ci", "pr_7").collect()}
    assert counts["dim_product"] == lay.products.count() + 1


def test_published_relations_are_read_by_any_session_and_views_follow_new_rows(spark, tmp_path, sf001):
    raw = os.path.join(str(tmp_path), "raw")
    for table in RAW_SCHEMAS:
        scan_raw(spark, sf001, table).write.parquet(os.path.join(raw, f"{table}.parquet"))
    for target, base in (("dev", "analytics"), ("ci", "pr_8")):
        relations = publish.publish_layers(spark, Layers(spark, raw), target, base, os.path.join(str(tmp_path), "wh")).collect()
        expected = publish.model_frames(Layers(spark, raw))
        other = spark.newSession()
        assert {r.relation for r in relations} == set(expected)
        for r in relations:
            got, want = other.table(f"{r.schema_name}.{r.relation}"), expected[r.relation]
            assert got.dtypes == want.dtypes
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), r.relation
    before = spark.table("pr_8_silver.flag_drifted_readings").count()
    late = scan_raw(spark, sf001, "sensor_readings").limit(1).withColumns(
        {"reading_id": F.lit("made up"), "leg_id": F.lit("made up")})
    late.write.mode("append").parquet(os.path.join(raw, "sensor_readings.parquet"))
    spark.catalog.refreshByPath(raw)
    assert spark.newSession().table("pr_8_silver.flag_drifted_readings").count() == before + 1


def test_build_star_schema_rerun_replaces(spark, tmp_path, sf001):
    from coldtrace.plans import rebuild

    lay = Layers(spark, sf001)
    out = os.path.join(str(tmp_path), "star")
    a = rebuild.build_star_schema(spark, lay, out).count()
    b = rebuild.build_star_schema(spark, lay, out).count()
    assert a == b == lay.leg_metadata.count()
    assert spark.table("dedup_readings").count() == lay.deduped.count()


def test_build_and_test_skips_downstream_of_failed_key_checks(spark, tmp_path):
    from coldtrace.plans import rebuild
    from tests.builders import leg, reading, shipment

    d = write_raw(spark, str(tmp_path), shipments=[shipment("S1")], shipment_legs=[leg("L1")],
                  sensor_readings=[reading("r1")])
    rows = rebuild.build_and_test(spark, Layers(spark, d), os.path.join(str(tmp_path), "b"),
                                  rebuild.BuildPolicy(strict=False)).collect()
    assert {r.status for r in rows} == {"built"}
    strict = rebuild.build_and_test(spark, Layers(spark, d), os.path.join(str(tmp_path), "c"),
                                    rebuild.BuildPolicy(strict=True)).collect()
    status = {r.model: r.status for r in strict}
    # the null upper bound of the second product fails stage_products under the strict policy
    assert status["stage_products"] == "failed"
    assert status["dim_product"] == "skipped" and status["leg_conditions"] == "skipped"
    assert status["sequence_events"] == "built"
