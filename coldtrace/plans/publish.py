"""Publishing the layers under environment-isolated schema names.

Staging and cleaning models are published as views, star models as
tables.  Target ``dev`` uses the layer name itself as the schema; any other
target uses ``<base schema>_<layer>``, so a pull-request build never
touches the tables of another environment.  Raw tables are shared and
never written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.layers import Layers
from coldtrace.plans.layer_views import view_queries

BRONZE_MODELS = ("stage_products", "stage_carriers", "stage_routes", "stage_shipments",
                 "stage_legs", "stage_readings", "stage_events")
SILVER_MODELS = ("dedup_readings", "normalize_units", "device_drift", "flag_drifted_readings",
                 "sequence_events")
GOLD_MODELS = ("dim_product", "dim_route", "dim_carrier", "dim_date", "leg_conditions")

MATERIALIZATION = {"bronze": "view", "silver": "view", "gold": "table"}
PUBLISH_COLUMNS = ["target", "relation", "layer", "schema_name", "materialization"]


def schema_name(target: str, base_schema: str, layer: str | None) -> str:
    """Schema of a layer for a target: the layer on dev, ``<base>_<layer>`` elsewhere."""
    if not layer:
        return base_schema
    layer = layer.strip()
    return layer if target == "dev" else f"{base_schema}_{layer}"


def staged_frames(layers: Layers) -> dict[str, DataFrame]:
    """The staging models by name.  Unlike the later models, defining them runs no job."""
    return {
        "stage_products": layers.products, "stage_carriers": layers.carriers,
        "stage_routes": layers.routes, "stage_shipments": layers.shipments,
        "stage_legs": layers.legs, "stage_readings": layers.readings,
        "stage_events": layers.events,
    }


def model_frames(layers: Layers) -> dict[str, DataFrame]:
    """The 17 models of one build, by name."""
    return {
        **staged_frames(layers), "dedup_readings": layers.deduped,
        "normalize_units": layers.normalized, "device_drift": layers.drift,
        "flag_drifted_readings": layers.flagged, "sequence_events": layers.sequenced,
        "dim_product": layers.dim_product, "dim_route": layers.dim_route,
        "dim_carrier": layers.dim_carrier, "dim_date": layers.dim_date,
        "leg_conditions": layers.leg_conditions,
    }


def layer_of(model: str) -> str:
    if model in BRONZE_MODELS:
        return "bronze"
    if model in SILVER_MODELS:
        return "silver"
    return "gold"


def relation_name(schema: str, model: str) -> str:
    """The catalog name a published model is read by: ``schema.model``, quoted."""
    return f"`{schema}`.`{model}`"


def publish_layers(spark: SparkSession, layers: Layers, target: str, base_schema: str,
                   warehouse_dir: str) -> DataFrame:
    """Publish the 17 models for ``target``; return one row per relation.

    Each schema is a catalog database under ``warehouse_dir``.  Staging and
    cleaning models become catalog views over the raw files, which any session
    can read and which follow new raw data.  Star models become Parquet
    tables, overwritten on every run, so a rerun replaces rather than appends.
    """
    schemas = {layer: schema_name(target, base_schema, layer) for layer in MATERIALIZATION}
    for schema in schemas.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{os.path.join(warehouse_dir, schema)}.db'")
    for model, query in view_queries(layers.location, schemas["bronze"], schemas["silver"]).items():
        spark.sql(f"CREATE OR REPLACE VIEW {relation_name(schemas[layer_of(model)], model)} AS {query}")
    frames = model_frames(layers)
    for model in GOLD_MODELS:
        frames[model].write.mode("overwrite").format("parquet").saveAsTable(relation_name(schemas["gold"], model))
    rows = [(target, model, layer_of(model), schemas[layer_of(model)], MATERIALIZATION[layer_of(model)]) for model in frames]
    return spark.createDataFrame(rows, "target string, relation string, layer string, "
                                       "schema_name string, materialization string")


def read_published(spark: SparkSession, target: str, base_schema: str, model: str) -> DataFrame:
    """Read a published model back by its target and name."""
    return spark.table(relation_name(schema_name(target, base_schema, layer_of(model)), model))


def published_row_counts(spark: SparkSession, target: str, base_schema: str) -> DataFrame:
    """Row count of every published relation of a target."""
    frames = [
        read_published(spark, target, base_schema, m).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(m).alias("relation"), F.col("rows").cast("bigint"))
        for m in (*BRONZE_MODELS, *SILVER_MODELS, *GOLD_MODELS)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
