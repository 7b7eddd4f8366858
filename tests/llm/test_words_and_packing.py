"""Word hashing, tokenizing and packing against plain Python."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from accesslens.llm import packing, sharding
from accesslens.llm.words import split_words, text_chunks

TEXTS = ["A b  a", "", None, "x\ty\nz", "don't, it's 3.14!! é, <b>", "b", " ", "word " * 3000]
ROWS = "doc_id long, text string, length string"


def test_words_equal_a_plain_split():
    words = split_words(pa.array(TEXTS), lower=True)
    plain = [(t or "").encode().lower().split() for t in TEXTS]
    assert words.counts.tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)] == flat
    assert len(set(zip(flat, words.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(words.hashes.tolist()))


def test_windows_stay_inside_a_text():
    words = split_words(pa.array(["a b c", "b c", None, "a b"]))
    begin, hashes = words.windows(2)
    assert begin.tolist() == [0, 1, 3, 5]
    assert hashes[1] == hashes[2] and hashes[0] == hashes[3] != hashes[1]


def test_chunks_keep_every_row_whole():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 3_000_000, None, "a", "y" * 2_500_000, ""]})
    parts = list(text_chunks([batch, batch.slice(0, 0)]))
    assert [t for p in parts for t in p.column("text").to_pylist()] == batch.column("text").to_pylist()


def test_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    ids, bounds = packing.WordTokenizer(path).encode(pa.array(TEXTS))
    plain = Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, bounds[1:-1])] == [x.ids for x in plain]


def test_packing_is_a_round_trip(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(5, "b", None), (None, "b", None)]
    out = packing.pack_documents(spark.createDataFrame(rows, ROWS), capacity=64).collect()
    encoder = packing.WordTokenizer(packing.default_tokenizer())
    ids, bounds = encoder.encode(pa.array([r[1] for r in rows]))
    expected = sorted((str(r[0]), [*x.tolist(), 0]) for r, x in zip(rows, np.split(ids, bounds[1:-1]), strict=True) if r[0] not in (5, None))
    found: dict = {}
    for r in sorted(out, key=lambda r: r["start"]):
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        if r["doc_id"] not in (5, None):
            found.setdefault(str(r["doc_id"]), []).extend(r["ids"])
    assert sorted(found.items()) == expected
    assert sum(r["doc_id"] in (5, None) for r in out) == 3
    places: dict = {}
    for r in out:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    total = sum(r["length"] for r in out)
    assert len(places) <= -(-total // 64) + 1


def test_plan_uses_every_piece_once_and_fills_exactly():
    counts = {100: 3, 60: 5, 40: 5, 30: 4, 20: 2, 50: 2, 7: 9}
    plan = packing.packing_plan(counts, 100)
    for length, n in counts.items():
        ranges = sorted((a, b) for size, a, b, *_ in plan if size == length)
        assert ranges[0][0] == 0 and ranges[-1][1] == n and all(x[1] == y[0] for x, y in zip(ranges, ranges[1:], strict=False))
    sequences = max(p[4] + (p[2] - p[1]) // p[3] for p in plan)
    assert sequences == -(-sum(k * n for k, n in counts.items()) // 100)


@pytest.mark.parametrize("empty", [True, False])
def test_shards_are_balanced_and_gapless(spark, empty):
    rows = [] if empty else [(i % 400, "t") for i in range(700)] + [(None, None)] * 350
    out = sharding.assign_shards(spark.createDataFrame(rows, "id long, text string"), ["id", "text"], shards=16).collect()
    assert sorted(map(str, ((r["id"], r["text"]) for r in out))) == sorted(map(str, rows))
    slots: dict = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert empty or {len(s) for s in slots.values()} <= {1050 // 16, 1050 // 16 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_key_columns_may_have_any_name(spark):
    rows = [(i % 9, None if i % 4 else i, i, i % 2) for i in range(100)]
    names = ["copies", "first", "cell", "point"]
    docs = spark.createDataFrame(rows, "copies long, first long, cell long, point long")
    out = sharding.assign_shards(docs, names, shards=3)
    assert out.columns == [*names, "shard", "slot"]
    assert sorted(map(repr, (tuple(r)[:4] for r in out.collect()))) == sorted(map(repr, rows))
    assert sharding.assign_shards(docs.limit(0), names).count() == 0
    renamed = docs.withColumnsRenamed({"copies": "shard", "first": "slot"})
    assert {r["shard"] for r in sharding.assign_shards(renamed, renamed.columns, shards=3).collect()} == {0, 1, 2}


def test_a_new_shard_moves_few_rows_with_slack():
    counts = {c: 50 for c in range(sharding.CELLS)}
    where = lambda n: {(c, r): s for c, a, b, s, _ in sharding.ring_plan(counts, n, slack=0.25) for r in range(a, b)}
    old, new = where(16), where(17)
    assert sum(old[k] != new[k] for k in old) < 0.2 * len(old)


def test_no_documents_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], ROWS)).count() == 0
