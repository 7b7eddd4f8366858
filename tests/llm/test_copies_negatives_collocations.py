"""Equal texts, hard negatives and collocations against brute-force versions, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from accesslens.llm import collocations, exact_copies, hard_negatives

DOCS = "doc_id long, text string, lang string, keep_id string, part int"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Invented rows: copies in other case, repeated rows, NULLs, an empty and a long text."""
    rng = random.Random(5)
    words = ["Red", "red", "fox", "ÉTÉ", "été", "runs", "x\x1fy", "o'er", "…"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"]) for _ in range(n))
    some = [text(rng.randint(1, 12)) for _ in range(40)]
    rows = [(i, rng.choice([str.upper, str.lower, str])(rng.choice(some)) if i % 2 else rng.choice(some), rng.choice(["en", "de", None]), "k", 1) for i in range(300)]
    rows += [(i, some[0], "en", None, None) for i in range(300, 420)]
    rows += [(500, None, "en", "a", 1), (501, "", None, "a", 1), (502, text(30_000), "en", "a", 1), (None, some[1], "de", None, 2), (None, some[1], "de", None, 2), (None, "alone", "de", None, 2)]
    return [*rows, rows[0], rows[0], rows[310]]


@pytest.mark.parametrize("table_bytes", [exact_copies.TABLE_BYTES, 60])
def test_one_row_of_equal_texts_stays(spark, docs, table_bytes):
    """With tables of 60 bytes most contents are left over and partitioned again."""
    rows = spark.createDataFrame(docs, DOCS).repartition(5)
    out = exact_copies.equal_texts(rows, ["doc_id", "lang"], table_bytes=table_bytes).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[lowered(text)].append(doc_id)
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    expected = [(i, lang, largest(groups[lowered(t)]), len(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest()) for i, t, lang, *_ in docs]
    assert sorted(map(repr, expected)) == sorted(repr((r["doc_id"], r["lang"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in out)
    kept = [r for r in out if r["kept"]]
    assert all(r["doc_id"] == r["keep_id"] for r in kept)
    assert sorted(r["text_sha256"] for r in kept) == sorted({r["text_sha256"] for r in out})


def test_no_rows_have_no_copies(spark):
    assert exact_copies.equal_texts(spark.createDataFrame([], DOCS), ["doc_id"]).collect() == []


def brute_force_negatives(rows: list[tuple], every: int) -> list[tuple]:
    held = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            held[vec_id] = min(held.get(vec_id, (label, vector)), (label, vector))
    width = max(len(v) for _, v in held.values())
    ids = sorted(held)
    whole = np.array([[math.floor(256 * float(np.float32(x))) for x in held[i][1]] + [0] * (width - len(held[i][1])) for i in ids])
    out = []
    for at, anchor in enumerate(ids):
        if anchor % every:
            continue
        scores = whole @ whole[at]
        ranked = sorted((-int(s), i) for s, i in zip(scores, ids, strict=True) if i != anchor)
        same = [(i, -s) for s, i in ranked if held[i][0] == held[anchor][0]][:5]
        for positive, score in same:
            hard = [(i, -s) for s, i in ranked if held[i][0] != held[anchor][0] and 80 * score <= -100 * s <= 100 * score][:5]
            out += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard, 1)]
    return out


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "VISIT_ROWS", 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 7))
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in np.float32(centres[i % 6] * rng.uniform(0.2, 1) + rng.normal(size=7) * 0.2)]) for i in range(800)]
    rows += [(i, 1, [0.5, 0.25, 0.0]) for i in range(800, 900)]  # equal, shorter vectors
    rows += [(901, None, [1.0]), (902, 1, None), (903, 1, [None, 1.0]), (904, 2, [float("nan")]), (905, 2, [float("inf")]), (None, 1, [1.0]), (910, 2, []), (920, 7, [9.0] * 7), rows[0], (10, 2, rows[3][2])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank string")
    out = hard_negatives.hard_negatives(frame, frame.where("vec_id % 10 = 0"))
    expected = brute_force_negatives(rows, 10)
    assert sorted(tuple(r) for r in out.collect()) == sorted(expected) and expected


def test_search_visits_few_cells_of_clear_clusters():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.integers(-200, 200, (20, 8)), 100, axis=0) + rng.integers(0, 3, (2000, 8)).astype(float)
    index = hard_negatives.MultiIndex(vectors, [hard_negatives.codebook(vectors[:, :4]), hard_negatives.codebook(vectors[:, 4:])])
    seen = []

    def counted():
        for at, scores, rest in index.visit(vectors[0]):
            seen.append(len(at))
            yield at, scores, rest

    hard_negatives.windows_of(counted(), np.arange(2000), np.ones(2000, dtype=bool), [(-np.inf, np.inf)], 5)
    assert sum(seen) < 1000


def test_no_vectors_have_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(none, none).collect() == []


def brute_force_collocations(docs: list[tuple], least: int, best: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            longer = [c for q, c in f.items() if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and c >= least]
            if len(p) > 1 and a >= least and not any(100 * c >= 50 * a for c in longer):
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:best], 1)]
    return out


@pytest.mark.parametrize("told", [collocations.TOLD_WORDS, 50])
def test_collocations_equal_counting(spark, docs, monkeypatch, told):
    monkeypatch.setattr(collocations, "TOLD_WORDS", told)
    for least, best in ((10, 2000), (2, 15)):
        out = collocations.collocations(spark.createDataFrame(docs, DOCS).repartition(3), least=least, best=best)
        expected = brute_force_collocations(docs, least, best)
        assert sorted(tuple(r) for r in out.collect()) == sorted(expected) and expected


def test_scores_beyond_64_bits_are_exact(spark):
    one = spark.createDataFrame([(3_000_000_000, 3_000_000_001)], "n long, l long")
    assert one.selectExpr("(1000000 * cast(n as decimal(19, 0)) * n) div (cast(l as decimal(19, 0)) * l) as score").first()[0] == 1_000_000 * 3_000_000_000**2 // 3_000_000_001**2


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []
