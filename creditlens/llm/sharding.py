"""Assign rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of 64-bit hashes.  A row
belongs to the first point clockwise of its key's hash; when that point's shard
is full, it continues to the next point whose shard has room.  Only row counts
per arc of the ring are needed to decide where the overflow goes, so the driver
sees a few thousand numbers whatever the number of rows, and every row then
finds its shard and slot from its rank within its arc.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import saved

RANKED_ROWS = 50_000


def ring_points(shards: int, virtual_nodes: int, seed: int = 7) -> tuple[list[int], list[int]]:
    """Sorted positions (signed 64-bit) and the shard of each.  A shard's points don't
    depend on the others, so a new shard takes keys only into itself."""
    at = np.concatenate([np.random.default_rng([seed, s]).integers(-2**63, 2**63 - 1, size=virtual_nodes)
                         for s in range(shards)])
    order = np.argsort(at, kind="stable")
    return at[order].tolist(), (order // virtual_nodes).tolist()


def capacities(rows: int, shards: int) -> list[int]:
    """Rows that each shard takes: equal, with the odd ones on the first shards."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def flows(counts: list[int], owners: list[int], room: list[int]) -> list[list[tuple[int, int, int]]]:
    """For each arc the stretches ``(first rank, shard, first slot)`` of its rows.

    Rows first fill their own shard; what doesn't fit continues clockwise.
    """
    room, used = list(room), [0] * len(room)
    out: list[list[tuple[int, int, int]]] = [[] for _ in counts]
    left = list(counts)

    def place(arc: int, shard: int) -> None:
        n = min(left[arc], room[shard] - used[shard])
        if n:
            out[arc].append((counts[arc] - left[arc], shard, used[shard]))
            used[shard] += n
            left[arc] -= n

    for arc, shard in enumerate(owners):
        place(arc, shard)
    for arc in range(len(counts)):
        step = 1
        while left[arc] and step <= len(owners):
            place(arc, owners[(arc + step) % len(owners)])
            step += 1
    return out


def _arc_of(position: str, points: list[int]) -> Column:
    """The first ring point at or after the column ``position``, as a tree of comparisons."""
    def search(low: int, high: int) -> str:
        if low == high:
            return str(low % len(points))
        mid = (low + high) // 2
        return f"IF({position} <= {points[mid]}L, {search(low, mid)}, {search(mid + 1, high)})"
    return F.expr(search(0, len(points)))


def assign_shards(docs: DataFrame, shards: int = 8, virtual_nodes: int = 64) -> DataFrame:
    """Shards whose row counts differ by at most one.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has
    none), ``text_crc32`` (unsigned; a null text as empty), ``law`` (always
    ``rows``), ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard`` (always null: the row law says nothing about growth).

    Rows with the same doc_id share a place on the ring and spill over like any
    others, also when they are most of the table; null ids count as one id.  An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    points, owners = ring_points(shards, virtual_nodes)
    # The kept rows have fixed places, so a row's number is the same in each pass.
    placed = (rows.withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_at", F.xxhash64("doc_id"))
              .withColumn("_arc", _arc_of("_at", points))
              .withColumn("_order", F.xxhash64("_row")))

    by_arc = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    counts = [by_arc.get(a, 0) for a in range(len(points))]
    where = flows(counts, owners, capacities(sum(counts), shards))

    # Large arcs are ranked in parts of about RANKED_ROWS rows.
    spark = docs.sparkSession
    arcs = spark.createDataFrame(
        [(a, 1 + counts[a] // RANKED_ROWS, [list(s) for s in where[a]])
         for a in range(len(points)) if counts[a]],
        "_arc int, _parts long, _stretches array<array<long>>")
    placed = (placed.join(F.broadcast(arcs), "_arc")
              .withColumn("_part", F.pmod("_order", F.col("_parts"))))
    before = Window.partitionBy("_arc").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_arc", "_part").count()
              .select("_arc", "_part",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("_arc", "_part").orderBy("_order", "_row")
    ranked = (placed.withColumn("_inside", F.row_number().over(inside) - 1)
              .join(starts, ["_arc", "_part"])
              .withColumn("_rank", F.col("_start") + F.col("_inside"))
              .withColumn("_own", F.element_at(
                  F.filter("_stretches", lambda s: s[0] <= F.col("_rank")), -1)))
    return ranked.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.col("_own")[1].cast("int").alias("shard"),
        (F.col("_own")[2] + F.col("_rank") - F.col("_own")[0]).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents over eight shards of equal row counts."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
