"""Find equal texts with a Grace hash join of the corpus with itself.

Texts are first gathered in the task that reads them: a table of complete
contents maps every text to the first equal one, so copies are not moved. The
contents that remain are partitioned by hash into buckets small enough for one
table. Spark's shuffle and sort write the buckets to spill files. What a full
table cannot take is written out and partitioned again, by another hash, until
nothing is left. The tables are Python dicts: open addressing, where equal
hashes are settled by comparing the whole content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.staging import extended, staged, stored
from accesslens.llm.words import text_chunks

TABLE_BYTES = 32 << 20  # contents in one table, in each Python worker
TABLE_ROWS = 200_000  # rows gathered before a task tells what it found

GATHERED = "own_id long, own_row long, part long, text_sha256 string, content binary, copies long, last_id long, last_row long"
SETTLED = "part long, keep_id long, keep_row long, group_size long, content binary, copies long, last_id long, last_row long"

Rank = tuple[bool, int, int]  # rows without an id come first


class _Gathered:
    """Rows of one task and the different texts among them."""

    def __init__(self) -> None:
        self.places: dict[bytes, int] = {}
        self.digests: list[str] = []
        self.copies: list[int] = []
        self.last: list[Rank] = []
        self.first_row: list[int] = []
        self.place_of_row: list[int] = []
        self.kept: list[pa.RecordBatch] = []
        self.bytes = 0

    def add(self, ids: list[int | None], texts: list[bytes | None], first_row: int) -> None:
        for row, (own_id, text) in enumerate(zip(ids, texts, strict=True), first_row):
            content = (text or b"").lower()  # bytes: A-Z only
            place = self.places.setdefault(content, len(self.places))
            rank = (own_id is not None, own_id or 0, row)
            if place == len(self.digests):
                self.digests.append(hashlib.sha256(content).hexdigest())
                self.copies.append(1)
                self.last.append(rank)
                self.first_row.append(len(self.place_of_row))
                self.bytes += len(content)
            else:
                self.copies[place] += 1
                self.last[place] = max(self.last[place], rank)
            self.place_of_row.append(place)

    def told(self, keep: list[str], first_row: int) -> pa.RecordBatch:
        """All rows; the first one of each text also holds the content and what is known of its copies."""
        rows = len(self.place_of_row)
        content: list[bytes | None] = [None] * rows
        copies: list[int | None] = [None] * rows
        last: list[Rank | None] = [None] * rows
        for text, at, n, rank in zip(self.places, self.first_row, self.copies, self.last, strict=True):
            content[at], copies[at], last[at] = text, n, rank
        held = pa.Table.from_batches(self.kept).combine_chunks().to_batches()[0]
        numbers = range(first_row, first_row + rows)
        columns = [
            pa.array(numbers, pa.int64()),
            pa.array([numbers[self.first_row[place]] for place in self.place_of_row], pa.int64()),
            pa.array([self.digests[place] for place in self.place_of_row]),
            pa.array(content, pa.binary()),
            pa.array(copies, pa.int64()),
            pa.array([rank[1] if rank and rank[0] else None for rank in last], pa.int64()),
            pa.array([rank and rank[2] for rank in last], pa.int64()),
        ]
        names = [*keep, "own_id", "own_row", "part", "text_sha256", "content", "copies", "last_id", "last_row"]
        return pa.RecordBatch.from_arrays([*held.columns, *columns], names=names)


def gathered(docs: DataFrame, keep: list[str], table_bytes: int) -> DataFrame:
    """Every row with the number of its part: the equal texts that one task met together."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = TaskContext.get().partitionId() << 33
        table = _Gathered()
        for batch in text_chunks(batches):
            ids = batch.column("own_id")
            table.add(ids.to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), first_row + len(table.place_of_row))
            table.kept.append(batch.select([*keep, "own_id"]))
            if table.bytes >= table_bytes or len(table.place_of_row) >= TABLE_ROWS:
                yield table.told(keep, first_row)
                first_row += len(table.place_of_row)
                table = _Gathered()
        if table.kept:
            yield table.told(keep, first_row)

    return docs.mapInArrow(gather, extended(docs, keep, GATHERED))


def settled(parts: DataFrame, level: int, table_bytes: int) -> DataFrame:
    """Group equal contents bucket by bucket.

    Returns a row (part, keep_id, keep_row, group_size) for each part whose text
    found a place in the table of its bucket, and the other parts unchanged,
    with their content.
    """
    total = parts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    buckets = 2 * total // table_bytes + 1
    # The seed makes every level split the contents that met in one bucket before.
    bucket = F.pmod(F.xxhash64("content", F.lit(level)), F.lit(buckets)).alias("bucket")
    order = parts.select(bucket, "part", "content", "copies", "last_id", "last_row").repartition("bucket").sortWithinPartitions("bucket")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.binary() if name == "content" else pa.int64()) for name in (x.split()[0] for x in SETTLED.split(", "))])
        groups: dict[bytes, tuple[list[int], int, Rank]] = {}
        held, current = 0, None

        def told() -> pa.RecordBatch:
            rows = [(part, last[1] if last[0] else None, last[2], copies) for parts_of, copies, last in groups.values() for part in parts_of]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 4
            none = pa.nulls(len(rows), pa.int64())
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.nulls(len(rows), pa.binary()), none, none, none], schema=schema)

        for batch in text_chunks(batches, "content"):
            left: list[dict] = []
            for row in batch.to_pylist():
                if row["bucket"] != current:
                    if groups:
                        yield told()
                    groups, held, current = {}, 0, row["bucket"]
                content, rank = row["content"], (row["last_id"] is not None, row["last_id"] or 0, row["last_row"])
                group = groups.get(content)
                if group:
                    group[0].append(row["part"])
                    groups[content] = (group[0], group[1] + row["copies"], max(group[2], rank))
                elif held < table_bytes:  # an empty table takes a text of any length
                    groups[content] = ([row["part"]], row["copies"], rank)
                    held += len(content) + 1
                else:
                    # Once full, a table takes no new text, so all copies of this one are left over.
                    left.append({"keep_id": None, "keep_row": None, "group_size": None} | {k: v for k, v in row.items() if k != "bucket"})
            if left:
                yield pa.RecordBatch.from_pylist(left, schema=schema)
        if groups:
            yield told()

    return order.mapInArrow(settle, SETTLED)


def equal_texts(docs: DataFrame, keep: list[str], own_id: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty.
    The row with the largest ``own_id`` (an integer column) stays; rows without
    one come last, and of repeated rows exactly one stays. Returns the columns
    ``keep``, which must not have the names of those added: keep_id, group_size,
    kept and text_sha256 (of the lower-cased text). An empty table gives no rows.
    """
    # Kept columns travel in one struct, so that their names cannot clash with those used here.
    rows = docs.select(F.struct(*keep).alias("kept_columns"), F.col(own_id).cast("long").alias("own_id"), "text")
    found = staged(gathered(rows, ["kept_columns"], table_bytes), "gathered")
    left = found.where("content is not null")
    groups: DataFrame | None = None
    level = 0
    while groups is None or not left.isEmpty():
        told = staged(settled(left, level, table_bytes), "settled")
        done = told.where("content is null").select("part", "keep_id", "keep_row", "group_size")
        groups, left, level = done if groups is None else groups.union(done), told.where("content is not null"), level + 1
    return found.select("kept_columns", "own_row", "part", "text_sha256").join(groups, "part").select(
        "kept_columns.*", "keep_id", "group_size", (F.col("own_row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored document the equal one that stays, and how many are equal."""
    return equal_texts(stored(spark, tables_dir, "documents"), ["doc_id"])
