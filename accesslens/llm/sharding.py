"""Deal rows out to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring of cells. A row belongs to the cell that
its hash names and goes to the next shard clockwise. No shard takes more than
its load bound: rows that meet a full shard go on clockwise. Only the row counts
of the cells, a table of fixed size, are needed to settle who goes where, and
changing the number of shards moves few rows beyond those of the new shard.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import staged, stored

CELLS = 4096
POINTS_PER_SHARD = 64
SHARDS = 16

PLAN_SCHEMA = "cell int, first long, last long, shard int, slot long"


def ring_points(shards: int, points: int = POINTS_PER_SHARD, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A shard's points never depend on the others."""
    place = lambda s, i: int.from_bytes(hashlib.sha256(f"{s}/{i}".encode()).digest()[:8], "big") % cells
    return sorted((place(s, i), s) for s in range(shards) for i in range(points))


def load_bounds(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows of each shard. Without slack they add up to ``rows`` and differ by one at most."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def ring_plan(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple]:
    """Which ranks of a cell go to which shard, and to which slots there."""
    ring = ring_points(shards)
    room, taken = load_bounds(sum(counts.values()), shards, slack), [0] * shards
    waiting, at, plan = [], 0, []
    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        waiting.append((cell, at, 0, counts[cell]))
    for step in range(len(ring)):  # all rows try their nearest point before any goes a point further
        rest = []
        for cell, start, first, n in waiting:
            shard = ring[(start + step) % len(ring)][1]
            fits = min(n - first, room[shard] - taken[shard])
            if fits:
                plan.append((cell, first, first + fits, shard, taken[shard]))
                taken[shard] += fits
            if first + fits < n:
                rest.append((cell, start, first + fits, n))
        if not rest:
            break
        waiting = rest
    return plan


def assign_shards(rows: DataFrame, key: list[str], shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """The ``key`` columns of each row with its ``shard`` and a gapless ``slot`` inside it.

    Equal rows are dealt out one by one, so many copies of a row cannot fill a
    shard; NULLs are ordinary values. An empty table gives an empty result. Key
    columns may have any name; those named shard or slot are replaced by the new ones.
    """
    # Copies of a row are counted before the shuffle and are laid out again at the end.
    distinct = rows.groupBy(F.struct(*key).alias("row")).agg(F.count("*").alias("copies"))
    distinct = staged(distinct.withColumn("point", F.xxhash64("row")).withColumn("cell", F.pmod("point", F.lit(CELLS)).cast("int")), "ring")
    counts = {r["cell"]: r["n"] for r in distinct.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    plan = F.broadcast(rows.sparkSession.createDataFrame(ring_plan(counts, shards, slack), PLAN_SCHEMA))
    in_cell = Window.partitionBy("cell").orderBy("point", "row")
    ranked = distinct.withColumn("until", F.sum("copies").over(in_cell.rowsBetween(Window.unboundedPreceding, 0)))
    held = ranked.join(plan, "cell").where((F.col("until") > F.col("first")) & (F.col("until") - F.col("copies") < F.col("last")))
    begin = F.greatest(F.col("until") - F.col("copies"), "first")
    dealt = held.select("row", "shard", F.explode(F.sequence(begin, F.least("until", "last") - 1)).alias("rank"), "first", "slot")
    kept = [F.col("row")[k].alias(k) for k in key if k not in ("shard", "slot")]
    return dealt.select(*kept, "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return assign_shards(docs, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
