"""Size-checked broadcasting.

A side is broadcast only after a bounded count of its rows and bytes proves it
small; otherwise the join is left to the planner (sort-merge, with adaptive
skew handling).  Every call counts anew, so a table that has grown since an
earlier job is noticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound for dimension-like sides (products, carriers, routes, calendar).
DIMENSION_ROWS = 1_000_000
# Row bound for per-device verdict sides: one short string key and a flag per row.
DEVICE_ROWS = 2_000_000
# Byte bound of any broadcast side, as the values' own sizes.
BROADCAST_BYTES = 200_000_000
# Files up to this size in all (some 200,000 readings) are read by one task, which then needs no shuffle.
ONE_TASK_BYTES = 4_000_000
# Files behind one partition of rows that are sorted several times; in memory such rows take tens of times as much.
SORTED_PARTITION_BYTES = 16_000_000


def is_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes (reads at most ``max_rows + 1`` rows)."""
    text = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    width = sum(text, F.lit(8 * len(df.columns))).cast("bigint")
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when a bounded count proves it small, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def few_bytes(*frames: DataFrame, max_bytes: int = ONE_TASK_BYTES) -> bool:
    """True when the planner expects ``frames`` (scans of tables, unions of these) to read little in all; runs no job."""
    plans = (df._jdf.queryExecution().optimizedPlan() for df in frames)
    return sum(plan.stats().sizeInBytes() for plan in plans) <= max_bytes


def repartition_by_size(df: DataFrame, *keys: str, partition_bytes: int = SORTED_PARTITION_BYTES) -> DataFrame:
    """``df`` shuffled by ``keys`` into the session's number of partitions, or more where its files are large.

    So a partition, and the memory of a task that sorts it, stays the same as tables
    grow.  Rows that don't come from files have no known size and add no partitions.
    """
    plan = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [plan.apply(i) for i in range(plan.size())]
    files = [leaf.stats().sizeInBytes() for leaf in leaves if leaf.getClass().getSimpleName() == "LogicalRelation"]
    wanted = -(-sum(int(str(size)) for size in files) // partition_bytes)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(wanted, *keys) if wanted > usual else df.repartition(*keys)


def bring_together(df: DataFrame, few: bool, *keys: str | Column) -> DataFrame:
    """``df`` with equal keys in one partition: in a single one when there are ``few`` rows, else by a shuffle.

    What follows then needs no exchange of its own, so a small batch costs one job
    a step instead of one for each shuffle.
    """
    return df.coalesce(1) if few else df.repartition(*keys)
