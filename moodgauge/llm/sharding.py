"""Documents into shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a document belongs to the next point clockwise from its
own place. A shard takes no more than its share of the rows: documents that meet a full shard go
on clockwise to the next one with room. Shares differ by one row at most and add up to all rows,
so every shard ends exactly full, while only the overflow of the ring moves.

Only counts per arc of the ring are planned in one place: their number is shards times points times parts,
whatever the size of the data. Documents find their arc by a join with a grid of the ring, and
their place in it by a window per part of the arc, so that rows that share an id do not meet in one task.

Defined cases: NULL text has no bytes; a NULL id is a place on the ring like any other; repeated
rows are placed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

POINTS_PER_SHARD = 128
RING = 1 << 15
PARTS = 16


def ring_place(*columns: Column) -> Column:
    """A document's cell of the ring."""
    return F.pmod(F.xxhash64(*columns), F.lit(RING)).cast("int")


def ring_points(spark: SparkSession, shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every point, in clockwise order. Adding a shard leaves the other points."""
    points = spark.range(shards * POINTS_PER_SHARD).select(
        ring_place(F.lit("point"), F.col("id")).alias("cell"),
        F.floor(F.col("id") / POINTS_PER_SHARD).cast("int").alias("shard"))
    return sorted((row.cell, row.shard) for row in points.collect())


def fill_clockwise(points: list[tuple[int, int]], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal each arc's rows to shards with room: (arc, first, end, shard, slot of the first).

    Arcs are served in ring order. Rows ``first`` to ``end`` of the arc go to the nearest shard
    clockwise that is not full.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    pieces = []
    for arc in range(len(points)):
        left, first, at = counts.get(arc, 0), 0, arc
        while left:
            shard = points[at % len(points)][1]
            take = min(left, room[shard])
            if take:
                pieces.append((arc, first, first + take, shard, used[shard]))
                room[shard] -= take
                used[shard] += take
                first += take
                left -= take
            at += 1
    return pieces


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", into: str = "placement") -> DataFrame:
    """``docs`` with a struct column ``into``: ``shard``, ``slot`` (from 0, without gaps) and ``home``.

    ``home`` is the shard that owns the document's arc; it differs from ``shard`` for overflow.
    """
    spark = docs.sparkSession
    points = ring_points(spark, shards)
    cells = [cell for cell, _ in points]
    arcs = [bisect.bisect_left(cells, cell) % len(points) for cell in range(RING)]
    grid = spark.createDataFrame(list(enumerate(arcs)), "__cell int, __arc int")
    placed = docs.withColumn("__cell", ring_place(F.col(key))).join(F.broadcast(grid), "__cell")
    others = [F.xxhash64(c) for c in docs.columns if c != key and dict(docs.dtypes)[c][:3] != "map"]
    placed = placed.withColumn("__part", F.pmod(F.xxhash64(F.col(key), *others), F.lit(PARTS)).cast("int"))
    counts: dict[int, int] = {}
    before = []
    for arc, part, count in sorted(placed.groupBy("__arc", "__part").count().collect()):
        before.append((arc, part, counts.get(arc, 0)))
        counts[arc] = counts.get(arc, 0) + count
    before = spark.createDataFrame(before, "__arc int, __part int, __before long")
    pieces = spark.createDataFrame(
        [(arc, points[arc][1], first, end, shard, slot) for arc, first, end, shard, slot in fill_clockwise(points, counts, shards)],
        "__arc int, home int, first long, end long, shard int, slot long")
    # At most one piece per arc and one more per shard that fills up: a few thousand short rows.
    pieces = pieces.groupBy("__arc").agg(F.collect_list(F.struct("first", "end", "shard", "slot", "home")).alias("__pieces"))
    order = Window.partitionBy("__arc", "__part").orderBy(F.xxhash64(F.col(key)), F.col(key), *others)
    ranked = (placed.withColumn("__row", F.row_number().over(order) - 1).join(F.broadcast(before), ["__arc", "__part"])
              .withColumn("__rank", F.col("__before") + F.col("__row")).join(F.broadcast(pieces), "__arc"))
    piece = F.element_at(F.filter("__pieces", lambda p: (p["first"] <= F.col("__rank")) & (F.col("__rank") < p["end"])), 1)
    return (ranked.withColumn("__piece", piece)
            .withColumn(into, F.struct(F.col("__piece.shard").alias("shard"),
                                       (F.col("__piece.slot") + F.col("__rank") - F.col("__piece.first")).alias("slot"),
                                       F.col("__piece.home").alias("home")))
            .drop("__cell", "__arc", "__part", "__row", "__before", "__rank", "__pieces", "__piece"))
