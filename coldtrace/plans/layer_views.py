"""Catalog views of the staging and cleaning layers, as Spark SQL over the raw files.

A catalog view outlives its session and follows new raw data, but can only hold
SQL.  Each query here states the same rows as the operator of its name.
"""

from __future__ import annotations

from coldtrace.operators.cleaning import DEFAULT_GAP_SECONDS, DEFAULT_MIN_BIAS_C, DEFAULT_MIN_LEGS
from coldtrace.functions.temperature import DEVIATION_DECIMAL
from coldtrace.plans.suite import BRONZE
from coldtrace.sources.raw import table_path
from coldtrace.sources.schemas import RAW_SCHEMAS

# Cleaning models in the order they build on each other; {b} and {s} are the two layers' schemas.
CLEANING = {
    "dedup_readings": f"""
        SELECT * EXCEPT (previous_ts)
        FROM (SELECT *, lag(reading_ts) OVER (PARTITION BY leg_id, device_id ORDER BY reading_ts, reading_id) AS previous_ts
              FROM {{b}}.stage_readings)
        WHERE previous_ts IS NULL OR timestampdiff(SECOND, previous_ts, reading_ts) > {DEFAULT_GAP_SECONDS}""",
    "normalize_units": """
        SELECT *, if(temperature_unit <=> 'F', round((temperature_value - 32D) * 5D / 9D, 2), temperature_value)
                  AS temperature_value_c
        FROM {s}.dedup_readings""",
    "device_drift": f"""
        WITH ranges AS (
            SELECT leg_id, (safe_temp_min_c + safe_temp_max_c) / 2D AS midpoint
            FROM {{b}}.stage_legs JOIN {{b}}.stage_shipments USING (shipment_id) JOIN {{b}}.stage_products USING (product_id)
        ), bias AS (
            SELECT device_id, leg_id, sum(away) AS total, count(away) AS n
            FROM (SELECT device_id, leg_id, CAST(temperature_value_c - midpoint AS {DEVIATION_DECIMAL}) AS away
                  FROM {{s}}.normalize_units JOIN ranges USING (leg_id))
            GROUP BY device_id, leg_id
        )
        SELECT device_id, count(*) AS legs_observed,
               CAST(round(try_divide(sum(total), sum(n)), 2) AS DOUBLE) AS avg_deviation_c,
               count(*) >= {DEFAULT_MIN_LEGS} AND if(sum(n) > 0, abs(sum(total)) >= {DEFAULT_MIN_BIAS_C}BD * sum(n), NULL)
                   AS is_drift_flagged
        FROM bias GROUP BY device_id""",
    "flag_drifted_readings": """
        SELECT r.*, d.device_id IS NOT NULL AS is_drift_flagged
        FROM {s}.normalize_units r
        LEFT JOIN (SELECT device_id FROM {s}.device_drift WHERE is_drift_flagged) d ON r.device_id = d.device_id""",
    "sequence_events": """
        SELECT *, CAST(row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts, event_id) AS BIGINT) AS event_sequence
        FROM {b}.stage_events""",
}


def view_queries(location: str, bronze: str, silver: str) -> dict[str, str]:
    """The SELECT of every staging and cleaning view, by model, each after those it reads.

    ``location`` holds the raw tables; ``bronze`` and ``silver`` are the schemas of the two layers.
    """
    queries = {}
    for raw, model in BRONZE.items():
        columns = [f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMAS[raw].fields]
        queries[model] = f"SELECT DISTINCT {', '.join(columns)} FROM parquet.`{table_path(location, raw)}`"
    queries["stage_readings"] = queries["stage_readings"].replace(
        "CAST(temperature_value AS double)", "nullif(CAST(temperature_value AS double), double('NaN'))")
    names = {"b": f"`{bronze}`", "s": f"`{silver}`"}
    return queries | {model: query.format(**names) for model, query in CLEANING.items()}
