"""The declared check suite: 64 key, null, accepted-value and reference checks
over the staged, cleaned and star models, plus five singular checks.

``suite_checks()`` lists them; ``run_checks`` evaluates a list over a
mapping of model name to DataFrame and returns one row per check with its
violation count.  All null and accepted-value checks of a model share one
aggregate pass over it; key checks are one partial-then-final group-by each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.operators import checks
from coldtrace.sources.schemas import ACCEPTED_VALUES, RAW_KEYS, RAW_NOT_NULL, RAW_RELATIONSHIPS

BRONZE = {
    "products": "stage_products", "carriers": "stage_carriers", "routes": "stage_routes",
    "shipments": "stage_shipments", "shipment_legs": "stage_legs",
    "sensor_readings": "stage_readings", "shipment_events": "stage_events",
}

LAYER = {
    **{m: "bronze" for m in (*BRONZE, *BRONZE.values())},
    **{m: "silver" for m in ("dedup_readings", "normalize_units", "device_drift",
                             "flag_drifted_readings", "sequence_events")},
    **{m: "gold" for m in ("dim_product", "dim_route", "dim_carrier", "dim_date", "leg_conditions")},
}

SUITE_COLUMNS = ["check_name", "model", "layer", "column_name", "kind", "severity",
                 "violations", "passed"]


@dataclass(frozen=True)
class Check:
    """One data check: its kind, the model and column it reads, and its arguments."""

    name: str
    model: str
    column: str | None
    kind: str
    severity: str = "error"
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None


def _keyed(model: str, key: str) -> list[Check]:
    return [Check(f"unique_{model}_{key}", model, key, "unique"),
            Check(f"not_null_{model}_{key}", model, key, "not_null")]


def _not_null(model: str, column: str) -> Check:
    return Check(f"not_null_{model}_{column}", model, column, "not_null")


def _relationship(model: str, column: str, parent: str, parent_column: str) -> Check:
    return Check(f"relationships_{model}_{column}__{parent}_{parent_column}", model, column,
                 "relationships", parent=parent, parent_column=parent_column)


def bronze_checks(on_raw: bool = False) -> list[Check]:
    """Checks declared on the staging models (33), or the same ones on the raw tables."""
    out: list[Check] = []
    names = {raw: raw if on_raw else staged for raw, staged in BRONZE.items()}
    for raw, model in names.items():
        key = RAW_KEYS[raw]
        out += _keyed(model, key)
        out += [_not_null(model, c) for c in RAW_NOT_NULL[raw] if c != key]
        for (t, c), values in ACCEPTED_VALUES.items():
            if t == raw:
                out.append(Check(f"accepted_values_{model}_{c}", model, c, "accepted_values",
                                 values=values))
        for child, col, parent, pcol in RAW_RELATIONSHIPS:
            if child == raw:
                out.append(_relationship(model, col, names[parent], pcol))
    return out


def silver_checks() -> list[Check]:
    """Checks declared on the cleaning models (14)."""
    return [
        *_keyed("dedup_readings", "reading_id"),
        *_keyed("normalize_units", "reading_id"), _not_null("normalize_units", "temperature_value_c"),
        *_keyed("device_drift", "device_id"), _not_null("device_drift", "is_drift_flagged"),
        *_keyed("flag_drifted_readings", "reading_id"),
        _not_null("flag_drifted_readings", "is_drift_flagged"),
        *_keyed("sequence_events", "event_id"), _not_null("sequence_events", "event_sequence"),
    ]


def gold_checks() -> list[Check]:
    """Checks declared on the star models (17)."""
    return [
        *_keyed("dim_product", "product_id"), *_keyed("dim_route", "route_id"),
        *_keyed("dim_carrier", "carrier_id"), *_keyed("dim_date", "date_day"),
        *_keyed("leg_conditions", "leg_id"),
        _not_null("leg_conditions", "has_missing_metadata"),
        _not_null("leg_conditions", "has_drift_affected_readings"),
        _not_null("leg_conditions", "has_cold_chain_break"),
        _relationship("leg_conditions", "shipment_id", "stage_shipments", "shipment_id"),
        _relationship("leg_conditions", "product_id", "dim_product", "product_id"),
        _relationship("leg_conditions", "route_id", "dim_route", "route_id"),
        _relationship("leg_conditions", "carrier_id", "dim_carrier", "carrier_id"),
    ]


SINGULAR = {
    "check_rapid_fire": "dedup_readings",
    "check_unit_conversion": "normalize_units",
    "check_row_count_parity": "sequence_events",
    "check_drift_unscoreable": "leg_conditions",
    "check_missing_metadata": "leg_conditions",
}


def singular_checks() -> list[Check]:
    """The five multi-model checks."""
    return [Check(name, model, None, "singular") for name, model in SINGULAR.items()]


def suite_checks() -> list[Check]:
    """All 69 checks in model order; the first 33 test the raw tables, repeated rows included."""
    return bronze_checks(on_raw=True) + silver_checks() + gold_checks() + singular_checks()


def _singular_violations(name: str, models: dict[str, DataFrame]) -> DataFrame:
    if name == "check_rapid_fire":
        return checks.rapid_fire(models["dedup_readings"])
    if name == "check_unit_conversion":
        return checks.unit_conversion_errors(models["normalize_units"])
    if name == "check_row_count_parity":
        return checks.row_count_parity(models["stage_events"], models["sequence_events"])
    if name == "check_drift_unscoreable":
        return checks.drift_unscoreable_violations(models["leg_conditions"],
                                                   models["flag_drifted_readings"])
    if name == "check_missing_metadata":
        return checks.missing_metadata_violations(models["leg_conditions"])
    raise KeyError(name)


def _row(check: Check, violations) -> list:
    return [
        F.lit(check.name).alias("check_name"), F.lit(check.model).alias("model"),
        F.lit(LAYER.get(check.model)).alias("layer"),
        F.lit(check.column).cast("string").alias("column_name"), F.lit(check.kind).alias("kind"),
        F.lit(check.severity).alias("severity"), violations.cast("bigint").alias("violations"),
    ]


def _keyed_pass(df: DataFrame, key: str, group: list[Check]) -> DataFrame:
    """Key uniqueness and every not-null check of one model from one group-by on its key.

    The group-by aggregates map-side first (one partial row per key and
    task); a second, global aggregate over the groups yields the counts.
    """
    others = [c for c in group if c.kind == "not_null" and c.column != key]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c.column).isNull()).alias(f"_c{i}") for i, c in enumerate(others)],
    )
    k = F.col(key)
    totals = per_key.agg(
        F.count_if(k.isNotNull() & (F.col("_n") > 1)).alias("_unique"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).alias("_key_null"),
        *[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(others))],
    )
    cells = []
    for c in group:
        if c.kind == "unique":
            v = F.col("_unique")
        elif c.column == key:
            v = F.col("_key_null")
        else:
            v = F.col(f"_c{others.index(c)}")
        cells.append(F.struct(*_row(c, v)))
    return totals.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def _flat_pass(df: DataFrame, group: list[Check]) -> DataFrame:
    """Not-null and accepted-value checks of one model in one global aggregate."""
    aggs = []
    for i, c in enumerate(group):
        col = F.col(c.column)
        if c.kind == "not_null":
            aggs.append(F.count_if(col.isNull()).alias(f"_v{i}"))
        else:
            bad = col.isNotNull() & ~col.isin(*c.values)
            aggs.append(F.count_distinct(F.when(bad, col)).alias(f"_v{i}"))
    counts = df.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(*_row(c, F.col(f"_v{i}"))) for i, c in enumerate(group)
    ])).alias("r")).select("r.*")


def run_checks(checks_to_run: list[Check], models: dict[str, DataFrame]) -> DataFrame:
    """One row per check: name, model, layer, column, kind, severity, violations, passed.

    Per model, the key check and all not-null checks share one group-by on
    the key, and accepted-value checks share one global aggregate.
    """
    frames: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks_to_run:
        if c.kind in ("unique", "not_null", "accepted_values"):
            by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        df = models[model]
        keys = [c.column for c in group if c.kind == "unique"]
        if keys:
            keyed = [c for c in group if c.kind in ("unique", "not_null")]
            frames.append(_keyed_pass(df, keys[0], keyed))
            rest = [c for c in group if c not in keyed]
        else:
            rest = group
        if rest:
            frames.append(_flat_pass(df, rest))
    for c in checks_to_run:
        if c.kind == "relationships":
            v = checks.relationship_violations(
                models[c.model], c.column, models[c.parent], c.parent_column, c.model
            ).agg(F.coalesce(F.sum("occurrences"), F.lit(0)))
        elif c.kind == "singular":
            v = _singular_violations(c.name, models).agg(F.count(F.lit(1)))
        else:
            continue
        frames.append(v.toDF("_v").select(*_row(c, F.col("_v"))))
    result = reduce(lambda a, b: a.unionByName(b), frames)
    return result.withColumn("passed", F.col("violations") == 0).select(*SUITE_COLUMNS)


def suite_models(layers) -> dict[str, DataFrame]:
    """Every table that the suite reads, by name."""
    return {
        **{raw: layers.raw[raw] for raw in BRONZE},
        "stage_shipments": layers.shipments, "stage_events": layers.events,
        "dedup_readings": layers.deduped, "normalize_units": layers.normalized,
        "device_drift": layers.drift, "flag_drifted_readings": layers.flagged,
        "sequence_events": layers.sequenced, "dim_product": layers.dim_product,
        "dim_route": layers.dim_route, "dim_carrier": layers.dim_carrier,
        "dim_date": layers.dim_date, "leg_conditions": layers.leg_conditions,
    }
