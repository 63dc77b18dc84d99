"""Consistent-hash sharding with virtual nodes and exactly bounded loads.

The ring has a fixed number of equal cells.  Each shard stands at many places
of it (its virtual nodes), and a cell belongs to the next virtual node
clockwise.  A shard takes keys up to its capacity; those beyond it continue
clockwise to the next shard with room.  Only these keys move when loads change,
and no shard ever holds more than its capacity.  A shard's virtual nodes don't depend
on how many others there are, so a new shard takes its keys and moves few others.

Which cell's keys go where follows from the number of keys in each cell alone,
so the walk round the ring runs over that small table, and the keys themselves
are only numbered within their cell.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowpane.runtime import shared_root

RING_CELLS = 1 << 14
VIRTUAL_NODES = 64
_RANGES = "array<struct<cell: int, first: long, last: long, shard: int, slot: long>>"


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place every row in one of ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32``, ``shard`` and ``slot`` (the row's number in its shard,
    without gaps from 0), one row for each input row; other columns are
    dropped.  The key is ``doc_id``; a row without one is placed by its text.
    A null text counts as empty.  Repeated rows share their place on the ring
    and are counted before the shuffle, so that they don't burden one task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("size", "text_crc32")).otherwise(F.xxhash64("doc_id"))
    shared_root(docs.sparkSession)
    # Written once: the texts are read a single time for both uses below.
    rows = (rows.withColumn("cell", F.pmod(place, F.lit(RING_CELLS)).cast("int"))
            .groupBy("cell", "doc_id", "size", "text_crc32").agg(F.count("*").alias("copies")).checkpoint())

    ranges = _ring_ranges(docs.sparkSession, rows, shards)
    before = Window.partitionBy("cell").orderBy("doc_id", "size", "text_crc32")
    numbered = (rows.withColumn("end", F.sum("copies").over(before))
                .withColumn("number", F.explode(F.expr("sequence(end - copies, end - 1)"))))
    # The ranges are bounded by the ring's cells and the shards.
    placed = numbered.alias("r").join(
        F.broadcast(ranges).alias("g"), F.expr("r.cell = g.cell and r.number between g.first and g.last"))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))


def _ring_ranges(spark: SparkSession, rows: DataFrame, shards: int) -> DataFrame:
    counts = {row.cell: row.n for row in rows.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    nodes = (spark.range(shards * VIRTUAL_NODES)
             .select(F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(RING_CELLS)).alias("cell"),
                     F.expr(f"int(id div {VIRTUAL_NODES})").alias("shard")).orderBy("cell", "id").collect())
    total = sum(counts.values())
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    ranges = walk_ring(counts, [(node.cell, node.shard) for node in nodes], capacity)
    values = json.dumps([dict(zip(("cell", "first", "last", "shard", "slot"), r)) for r in ranges])
    return spark.range(1).select(F.inline(F.from_json(F.lit(values), _RANGES)))


def walk_ring(counts: dict[int, int], nodes: list[tuple[int, int]],
              capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Ranges (cell, first, last, shard, slot of the first) that place all keys.

    ``counts`` has the number of keys of each cell, ``nodes`` the virtual nodes
    as (cell, shard) in ring order, and ``capacity`` the most keys of each
    shard, enough for all keys together.  Keys at home come first; then those
    that found their shard full walk on clockwise, in ring order.  A range is
    cut only where a shard becomes full, so there are no more ranges than
    cells and shards together.
    """
    held = [0] * len(capacity)
    ranges, walking = [], []

    def place(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, capacity[shard] - held[shard])
        if taken:
            ranges.append((cell, first, first + taken - 1, shard, held[shard]))
            held[shard] += taken
        return first + taken

    node = 0
    for cell in sorted(counts):
        while node < len(nodes) and nodes[node][0] < cell:
            node += 1
        home = node % len(nodes)
        first = place(cell, 0, counts[cell], nodes[home][1])
        if first < counts[cell]:
            walking.append((cell, first, home))
    for cell, first, at in walking:
        while first < counts[cell]:
            at = (at + 1) % len(nodes)
            first = place(cell, first, counts[cell], nodes[at][1])
    return ranges
