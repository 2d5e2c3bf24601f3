"""Quarantine of raw rows that break a rule, and a build from the rows that don't.

Tables are examined parents first.  A row whose parent is set aside has nothing left
to refer to, so it is set aside too: a shipment with its carrier, a leg with its
shipment, readings and events with their leg.  Each table is written once, with
every broken rule beside the row, in a folder for accepted rows and one for others.

Readings, by far the largest table, are moved once: by leg, which serves the search for
copies and the one for their leg alike.  They are stored in the order of their leg and
logger, where neighbours resemble each other and take less room in files and shuffles.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.layers import Layers
from coldtrace.operators import staging
from coldtrace.operators.sizing import DIMENSION_ROWS, broadcast_if_small
from coldtrace.operators.star import DEFAULT_RISK_MINUTES, FACT_COLUMNS
from coldtrace.plans.rebuild import COMPRESSION, build_and_test
from coldtrace.plans.suite import bronze_checks, run_checks
from coldtrace.sources.raw import RawTables
from coldtrace.sources.schemas import ACCEPTED_VALUES, RAW_NOT_NULL, RAW_RELATIONSHIPS, RAW_SCHEMAS, RAW_TABLES

BROKEN, ACCEPTED = "broken_rules", "accepted"
# Their rows are stored as accepted readings and, with one more column, as flag_drifted_readings.
STORED_ELSEWHERE = ("stage_readings", "normalize_units")
READING_ORDER = ("leg_id", "device_id", "reading_ts", "reading_id")


def _own_rules(table: str) -> list[Column]:
    """For each rule on a table's own columns, its name where a row breaks it and null elsewhere."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null {c}")) for c in RAW_NOT_NULL[table]]
    rules += [F.when(~F.col(c).isin(*values), F.lit(f"accepted_values {c}"))
              for (t, c), values in ACCEPTED_VALUES.items() if t == table]
    if table == "sensor_readings":
        # a cleaned reading must have a temperature
        value = F.col("temperature_value")
        rules.append(F.when(value.isNull() | F.isnan(value), F.lit("temperature temperature_value")))
    return rules


def examined(raw: RawTables, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a raw table with the rules that each breaks, given its accepted parent rows."""
    rows, rules = raw[table].select(*RAW_SCHEMAS[table].fieldNames()), _own_rules(table)
    rows = (staging.readings_by_leg(rows) if table == "sensor_readings" else rows).dropDuplicates()
    for child, column, parent, key in RAW_RELATIONSHIPS:
        if child == table:
            known = accepted[parent].select(F.col(key).alias(f"_{column}")).distinct()
            rows = rows.join(broadcast_if_small(known, DIMENSION_ROWS), F.col(column) == F.col(f"_{column}"), "left")
            lost = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
            rules.append(F.when(lost, F.lit(f"relationships {column}")))
    return rows.select(*RAW_SCHEMAS[table].fieldNames(), F.array_compact(F.array(*rules)).alias(BROKEN))


def quarantine(spark: SparkSession, raw: RawTables, target_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write every raw table under ``target_dir``, and return its accepted rows and those set aside.

    Identical rows count once, and each is in exactly one of the two.  Rows set
    aside have their rules in ``broken_rules``.
    """
    accepted, aside = {}, {}
    for table in RAW_TABLES:
        path = os.path.join(target_dir, table)
        rows = examined(raw, table, accepted).withColumn(ACCEPTED, F.size(BROKEN) == 0)
        if table == "sensor_readings":
            rows = rows.sortWithinPartitions(ACCEPTED, *READING_ORDER)
        rows.write.mode("overwrite").partitionBy(ACCEPTED).parquet(path, compression=COMPRESSION)
        rows = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RAW_SCHEMAS[table])}, "
                                 f"{BROKEN} array<string>, {ACCEPTED} boolean").parquet(path)
        accepted[table] = rows.where(ACCEPTED).drop(BROKEN, ACCEPTED)
        aside[table] = rows.where(~F.col(ACCEPTED)).drop(ACCEPTED)
    return accepted, aside


def quarantine_and_build(spark: SparkSession, raw: RawTables, target_dir: str,
                         threshold_minutes: int = DEFAULT_RISK_MINUTES) -> DataFrame:
    """Set aside rows that break a rule, build the star schema from the rest and return its fact.

    The accepted rows are checked first and every model right after it is built.  A
    failed check raises RuntimeError, and nothing downstream of it is built.
    """
    accepted, _ = quarantine(spark, raw, os.path.join(target_dir, "examined"))
    _require(run_checks(bronze_checks(on_raw=True), accepted))
    build = os.path.join(target_dir, "build")
    layers = Layers(spark, raw.location, raw.with_tables(**accepted))
    # Accepted readings are distinct and none is NaN, so staging has no copies left to look for.
    layers.readings = staging.typed_readings(accepted["sensor_readings"])
    _require(build_and_test(spark, layers, build, threshold_minutes=threshold_minutes, views=STORED_ELSEWHERE))
    return spark.read.parquet(os.path.join(build, "gold", "leg_conditions")).select(*FACT_COLUMNS)


def _require(results: DataFrame) -> None:
    failed = [r.check_name for r in results.where(~F.coalesce("passed", F.lit(False))).select("check_name").collect()]
    if failed:
        raise RuntimeError(f"failed checks: {', '.join(sorted(failed))}")
