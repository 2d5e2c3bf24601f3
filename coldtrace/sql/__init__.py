"""Reference SQL (DuckDB dialect) stating what each query returns.

``models.sql`` defines every staged, cleaned and star model as a named
common table expression over the raw tables; ``accepted_rows.sql`` puts filtered
tables in the place of these; each other ``<name>.sql`` holds the final SELECT of
one query.  ``reference_sql(name)`` joins the two
into one runnable statement.  These serve as an independent statement of
the results for tests; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources

# Queries whose reference SQL is a model defined in models.sql.
MODEL_QUERIES = (
    "stage_products", "stage_carriers", "stage_routes", "stage_shipments", "stage_legs",
    "stage_readings", "stage_events", "dedup_readings", "normalize_units", "device_drift",
    "flag_drifted_readings", "sequence_events", "dim_product", "dim_route", "dim_carrier",
    "dim_date", "resolve_leg_metadata", "reading_intervals", "range_deviation", "leg_exposure",
    "spoilage_risk", "leg_emissions", "leg_conditions",
)


# Queries whose models read only the raw rows that break no rule.
ACCEPTED_ROWS_ONLY = ("quarantine_and_build",)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def query_names() -> list[str]:
    """Every query that has reference SQL."""
    files = [
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name not in ("models.sql", "accepted_rows.sql")
    ]
    return sorted(set(MODEL_QUERIES) | set(files))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = f"SELECT * FROM {name}" if name in MODEL_QUERIES else _read(name)
    models = _read("models")
    if name in ACCEPTED_ROWS_ONLY:
        models = models.replace("\nWITH\n", f"\nWITH\n{_read('accepted_rows')}", 1)
    return models + "\n" + body
