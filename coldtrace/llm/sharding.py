"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring.  A row belongs to the first point at
or after its own place.  When that point's shard is full, the row continues
clockwise to the next shard with room.  Capacities add up to the number of
rows, so row counts differ by at most one, and only the overflow moves away
from where plain consistent hashing would put it.

Which part of an arc goes where follows from row counts alone.  The counts of
all cells (arcs, each split a few ways so that one repeated key doesn't fill a
single task) are a table of bounded size.  Rows are then numbered within their
cell, and the number gives both the shard and the gapless slot in it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS_PER_SHARD = 256
CELL_SPLIT = 4
_RING = 1 << 40


def _ring(spark, shards: int, points: int) -> tuple[list[int], list[int]]:
    """The ring's points in order, and the shard that owns each."""
    owned = spark.range(shards * points).select(
        F.pmod(F.xxhash64(F.lit("point"), F.col("id") % points, (F.col("id") / points).cast("long")), F.lit(_RING)).alias("place"),
        (F.col("id") / points).cast("int").alias("shard"),
    )
    ordered = sorted({place: shard for place, shard in sorted(map(tuple, owned.collect()), reverse=True)}.items())
    return [place for place, _ in ordered], [shard for _, shard in ordered]


def split_cells(counts: dict[tuple[int, int], int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Deal the rows of each cell (arc, part) to shards of even capacity, the overflow clockwise.

    Returns (arc, part, from row, to row, shard, first slot).
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, pieces = [0] * shards, []
    # (position on the ring, cell, rows already dealt, rows left)
    waiting = [(cell[0], cell, 0, n) for cell, n in sorted(counts.items())]
    while waiting:
        overflow = []
        for at, cell, dealt, left in waiting:
            shard = owners[at]
            taken = min(left, room[shard] - filled[shard])
            if taken:
                pieces.append((*cell, dealt, dealt + taken, shard, filled[shard]))
                filled[shard] += taken
            if taken < left:
                overflow.append((at, cell, dealt + taken, left - taken))
        following, open_point = [0] * len(owners), None
        for at in reversed(range(2 * len(owners))):
            if filled[owners[at % len(owners)]] < room[owners[at % len(owners)]]:
                open_point = at % len(owners)
            if at < len(owners):
                following[at] = open_point
        waiting = [(following[at], cell, dealt, left) for at, cell, dealt, left in overflow]
    return pieces


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", tie: str | None = None, points: int = POINTS_PER_SHARD) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``tie`` names a column that orders rows of equal keys and lets a much
    repeated key spread over several tasks.  Null keys hash like any value.
    An empty table stays empty.  Columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    places, owners = _ring(spark, shards, points)
    rest = [F.col(tie)] if tie else []
    place = F.pmod(F.xxhash64(F.lit("row"), F.col(key)), F.lit(_RING))
    # Points are found in two steps: the ring's slice by division, then the few points in that slice.
    slices = 4 * len(places)
    by_slice: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for arc, point in enumerate(places):
        by_slice[point * slices // _RING].append((point, arc))
    table, after = [], 0
    for arc_slice in reversed(range(slices)):
        own = by_slice.get(arc_slice, [])
        table.append((arc_slice, [p for p, _ in own], (own[-1][1] + 1) % len(places) if own else after, len(own)))
        after = own[0][1] if own else after
    arcs = F.broadcast(spark.createDataFrame(table, "_slice long, _points array<long>, _next int, _own int"))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    # Of the slice's own points, those before the row's place are passed; the rest are still ahead.
    ahead = F.size(F.filter("_points", lambda point: point >= F.col("_place")))
    celled = (
        rows.select(*kept, place.alias("_place"), F.pmod(F.xxhash64(F.lit("part"), F.col(key), *rest), F.lit(CELL_SPLIT)).cast("int").alias("_part"))
        .withColumn("_slice", F.floor(F.col("_place") * F.lit(slices) / F.lit(_RING)))
        .join(arcs, "_slice")
        .withColumn("_arc", F.when(F.col("_own") == 0, F.col("_next")).otherwise(F.pmod(F.col("_next") - ahead, F.lit(len(places)))).cast("int"))
    )
    counts = {(r[0], r[1]): r[2] for r in celled.groupBy("_arc", "_part").count().collect()}
    dealt = defaultdict(list)
    for arc, part, begin, end, shard, slot in split_cells(counts, owners, shards):
        dealt[arc, part].append((begin, end, shard, slot))
    pieces = F.broadcast(
        spark.createDataFrame(
            [(*cell, sorted(own)) for cell, own in dealt.items()],
            "_arc int, _part int, _pieces array<struct<begin: long, end: long, shard: int, slot: long>>",
        )
    )
    order = Window.partitionBy("_arc", "_part").orderBy("_place", key, *rest)
    piece = F.filter("_pieces", lambda p: (p["begin"] <= F.col("_row")) & (F.col("_row") < p["end"]))[0]
    return (
        celled.withColumn("_row", (F.row_number().over(order) - 1).cast("long"))
        .join(pieces, ["_arc", "_part"])
        .withColumn("_piece", piece)
        .select(*kept, F.col("_piece.shard").alias("shard"), (F.col("_piece.slot") + F.col("_row") - F.col("_piece.begin")).alias("slot"))
    )
