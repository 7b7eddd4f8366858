"""Each text operator against a brute-force version on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from accesslens.llm import extraction, jaccard, passages, personal_data, quality, scoring, vector_search

SCHEMA = "doc_id long, text string, score string, spans int"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(200).split(), text(70)
    rows = [(i, text(rng.randint(0, 150)), "x", 1) for i in range(40)]
    for i in range(40, 60):  # near copies of one text
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(200)] = rng.choice(words)
        rows.append((i, " ".join(copy), None, None))
    rows += [(i, f"{text(30)} {passage} {text(20)}", None, None) for i in range(60, 66)]
    return [*rows, (70, None, None, None), (71, "", None, None), (72, "One two", None, 3), (73, "one  TWO", None, 3), (73, "one  TWO", None, 3), (None, "one two", None, 3), (74, text(20_000), None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_groups_equal_all_pairs(spark, texts):
    out = jaccard.jaccard_groups(frame(spark, texts), ["doc_id"]).collect()
    sets = []
    for doc_id, text, *_ in texts:
        w = (text or "").lower().split()
        sets.append((doc_id, {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()))
    name = [d for d, _ in sets]
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    low = min((x for x in (name[i], name[j]) if x is not None), default=None)
                    name[i] = name[j] = low
    expected = sorted((str(d), len(s), str(n)) for (d, s), n in zip(sets, name, strict=True))
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in out) == expected


def test_search_with_long_lists_equals_all_pairs():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 60, 80).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(common, 70, replace=False), rng.integers(0, 1 << 60, rng.integers(1, 20)).astype(np.uint64)])) for _ in range(40)]
    found = set(jaccard.t_occurrence_links(np.arange(40), sets, np.arange(40)))
    pairs = {(i, j) for i in range(40) for j in range(i + 1, 40) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    assert found == pairs and pairs


def test_repeated_passages_are_cut(spark, texts):
    out = passages.remove_repeated_passages(frame(spark, texts)).collect()
    held = [(d, (t or "").split()) for d, t, *_ in texts]
    first: dict = {}
    for doc_id, w in held:
        for i in range(len(w) - 49):
            if doc_id is not None:
                key = tuple(w[i : i + 50])
                first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, w in held:
        keep = [True] * len(w)
        for i in range(len(w) - 49):
            if doc_id is not None and first[tuple(w[i : i + 50])] < doc_id:
                keep[i : i + 50] = [False] * 50
        expected.append((str(doc_id), len(w), keep.count(False), " ".join(x for x, k in zip(w, keep, strict=True) if k)))
    assert sorted((str(r[0]), *r[1:]) for r in out) == sorted(expected)
    assert any(e[2] for e in expected)


def test_scores_are_probabilities_and_base_counts_words(spark, texts):
    docs = frame(spark, texts)
    out = {r["doc_id"]: r for r in scoring.score_texts(docs, docs.where("doc_id < 40"), ["doc_id"]).collect()}
    count = Counter(w for d, t, *_ in texts if d is not None and d < 40 for w in [*(t or "").lower().split(), None])
    total, kinds = sum(count.values()), len(count)
    for doc_id, text, *_ in texts:
        w = [*(text or "").lower().split(), None]
        r = out[doc_id]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(count[x] > 0 for x in w), total)
        assert math.isclose(r["base_score"], sum(math.log10((count[x] + 1) / (total + kinds + 1)) for x in w), rel_tol=1e-9)
        assert r["score"] < 0
    assert scoring.score_texts(docs, docs.limit(0), ["doc_id"]).where("score is null or n_known > 0").count() == 0


def test_rare_words_score_the_same_joined_or_broadcast(spark, texts, monkeypatch):
    docs = frame(spark, [r for r in texts if r[0] is not None and r[0] != 73])
    score = lambda: {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, docs.where("doc_id < 40"), ["doc_id"]).collect()}
    broadcast = score()
    monkeypatch.setattr(scoring, "HEAD_WORDS", 100)
    joined = score()
    assert all(math.isclose(joined[d], broadcast[d], rel_tol=1e-5) for d in broadcast)


def test_words_learned_from_a_larger_corpus_are_likelier(spark, texts):
    docs = frame(spark, texts)
    score = lambda seen: scoring.score_texts(docs.where("doc_id = 74"), docs.where(f"doc_id < {seen}"), ["doc_id"]).first()["score"]
    assert score(4) < score(12) < score(40)


def test_every_context_predicts_a_distribution(spark, texts):
    grams = scoring.corpus_counts(frame(spark, texts)).where("kind = 'gram'")
    nodes = scoring.trie_nodes(grams)
    contexts = [r[0] >> 8 for r in grams.select("key").orderBy("n", "key").limit(60).collect()] + [0x0102030405, 0x0102030420]  # the last two are unseen
    keys = spark.createDataFrame([(c << 8 | b,) for c in set(contexts) for b in range(256)], "key long")
    chance = Counter()
    for key, log in scoring.gram_scores(keys, nodes).collect():
        chance[key >> 8] += 10**log
    assert len(chance) == len(set(contexts)) and np.allclose(list(chance.values()), 1, atol=1e-6)


def test_rare_contexts_count_joined_or_broadcast(spark, texts, monkeypatch):
    docs = frame(spark, [r for r in texts if r[0] is not None and r[0] != 73])
    score = lambda: {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, docs.where("doc_id < 40"), ["doc_id"]).collect()}
    broadcast = score()
    monkeypatch.setattr(scoring, "HEAD_GRAMS", 50)
    joined = score()
    assert all(math.isclose(joined[d], broadcast[d], rel_tol=1e-5) for d in broadcast)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices(["stone", "river", "walks", "under", "light"], k=30))
    rows = [(i, good() if i % 2 else good().upper().replace(" ", "!! "), None, None) for i in range(400)]
    labelled = spark.createDataFrame([(t, i % 2) for i, t, *_ in rows[:200]], "text string, quality int")
    docs = frame(spark, [*rows[200:], (900, None, None, None), (901, "", None, None)])
    out = {r["doc_id"]: r for r in quality.classify_quality(docs, labelled, ["doc_id"]).collect()}
    assert np.mean([out[i]["predicted"] == i % 2 for i in range(200, 400)]) > 0.95
    assert out[900]["score"] == out[901]["score"] and all(0 <= r["score"] <= 1 for r in out.values())
    assert {r["score"] for r in quality.classify_quality(docs, labelled.limit(0), ["doc_id"]).collect()} == {0.5}


def test_personal_data(spark):
    # All addresses, numbers and keys are made up for the test.
    key = "a81f00c7d2e94b5f9a0c"
    rows = [
        (1, f'Mail é b.c@d.example, +1 (437) 555-0689; 4111 1111 1111 1111 and 1.2.3.4 or 1.2.3.400 token = "{key}"', "s", 7),
        (2, None, None, 7), (3, "", None, 7), (4, "No data, version 3.14 of an extraordinarily long word", None, 7), (5, "7" * 3000, None, 7),
    ]
    docs = frame(spark, rows)
    clean = {r["doc_id"]: r for r in personal_data.redact_personal_data(docs).collect()}
    assert clean[1]["text"] == 'Mail é [EMAIL], [PHONE]; [CARD] and [IP] or 1.2.3.400 token = "[SECRET]"' and clean[1]["spans"] == 7
    assert [clean[i]["text"] for i in (2, 3, 4)] == [None, "", rows[3][1]]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in personal_data.personal_spans(docs).collect()}
    assert found[1][0] == (7, 20) and found[2] == found[3] == found[4] == []


def test_secrets_are_learned_from_texts_without_cue_words_too(spark):
    # All keys are made up for the test. The texts with a cue word hold no plain word that is long enough to learn from.
    keys = ["".join("k7Qz2mX9w4Lp8sD1vB6n"[(i * 7 + j * 3) % 20] for j in range(12 + i % 8)) for i in range(40)]
    plain = [a + b for a in ("communication", "straightforward", "understanding") for b in ("", "s", "ly", "ness", "less")]
    rows = [(i, f"token = {key}", None, None) for i, key in enumerate(keys)] + [(100 + i, f"a {word} of it", None, None) for i, word in enumerate(plain)]
    rows.append((200, "found m4Kx81Tq7Zp2Vw in a file", None, None))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(frame(spark, rows)).collect()}
    assert clean[200] == "found [SECRET] in a file"
    assert all(clean[100 + i] == f"a {word} of it" for i, word in enumerate(plain))


def test_secrets_that_overlap_numbers_or_are_short(spark):
    # The token, which holds a valid card number, and the password are made up for the test.
    token = "ab4111111111111111cdef00a1b2c3d4e5f6a7b8"
    rows = [(1, f"token = {token} end", None, None), (2, "password: hunter22. Next", None, None), (3, "The secret garden: open at 9", None, None)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(frame(spark, rows)).collect()}
    assert clean == {1: "token = [SECRET] end", 2: "password: [SECRET]. Next", 3: rows[2][1]}


def test_stored_spans_equal_plain_patterns(spark, tmp_path):
    # Addresses and numbers are made up for the test.
    parts = ["é a.b@c.example", "1.2.3.4", "1.2.3.400", "4111 1111 1111 1111", "4111 1111 1111 1112", "+49 (151) 234-5678", "x@y", "+1 2", "word", "007.1.1.1.5"]
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice(parts) for _ in range(n)), None, None) for i, n in enumerate([1, 2, 5, 40, 129, 3000])]
    rows += [rows[2], (6, None, None, None), (7, "", None, None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def luhn(value):
        digits = [int(c) for c in value if c.isdigit()][::-1]
        return 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0

    valid = {
        "email": lambda v: True, "ip": lambda v: all(int(x) < 256 for x in v.split(".")), "card": luhn,
        "phone": lambda v: 10 <= sum(c.isdigit() for c in v) <= 15,
    }
    expected = {}
    for i, text, *_ in rows:
        spans = [(m.start(), k, m.end(), kind) for k, kind in enumerate(valid) for m in re.finditer(personal_data.PATTERNS[kind], text or "") if valid[kind](m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        expected[i] = (*(sum(s[3] == kind for s in spans) for kind in valid), hashlib.sha256(listed.encode()).hexdigest())
    out = personal_data.document_spans(spark, str(tmp_path)).collect()
    assert len(out) == len(rows)
    assert all(tuple(r)[1:6] == expected[r["doc_id"]] for r in out)


def test_a_text_with_very_many_addresses(spark):
    n = 20_000
    text = "".join(f"é u{i}@mail.example, " for i in range(n))
    clean = personal_data.redact_personal_data(frame(spark, [(1, text, None, None)])).first()["text"]
    assert clean == "é [EMAIL], " * n


def test_no_documents_have_no_personal_data(spark):
    assert personal_data.redact_personal_data(frame(spark, [])).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    page = lambda text: f"<html><body><div>Site line</div>{text}</body></html>"
    own = "".join(f"<p>Paragraph {i} of the only text on this page</p>" for i in range(9))
    rows = [(1, "http://h/a?x=1", page(own)), (2, "http://h/a?x=2", page(own)), (3, "http://h/a?x=3", page(own + "<p>Seen 7 times</p>")), (4, "http://h/b", page("<p>Another text</p>"))]
    out = {r["page_id"]: r["text"] for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert out[1] == out[2] == "\n\n".join(f"Paragraph {i} of the only text on this page" for i in range(9))
    assert out[3] == out[1] + "\n\nSeen 7 times" and out[4] == "Another text"


def test_class_names_around_the_main_text_do_not_drop_it():
    text = lambda html: extraction.main_text(extraction.page_lines(html), [])
    for name in ("no-sidebar", "right-sidebar", "comments-open"):
        assert text(f"<body class='{name}'><p>Plain</p></body>") == "Plain"
        assert text(f"<body><div class='{name}'><article class='post widget'><p>Long text</p></article></div></body>") == "Long text"
        assert text(f"<body><div class='{name}'><main><p>Long text</p></main></div><p>Top</p></body>") == "Long text"
    assert text("<article>Post</article><div class='comments'><article class='comment'>Nice, and longer!</article></div>") == "Post"


def test_main_text(spark):
    page = lambda body, extra="": f"<html><title>t</title><script>x('</p>')</script><nav><a>Home</a></nav>{extra}{body}<footer>(c)</footer></html>"
    article = "<article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>Four<div class='comments'><p>Nice!</p></div><p>Five</article>"
    rows = [
        (1, "http://h/a/1", page(article)),
        (2, "http://h/a/2", page("<div>Own text</div>", "<div>Site line</div>")),
        (3, "http://h/a/3", page("<div>Other text</div>", "<div>Site line</div>")),
        (4, None, page("<p>Alone</p>")), (5, "http://x/", None), (6, "http://h/b", ""), (None, "http://h/b", "plain"),
    ]
    out = {r["page_id"]: r["text"] for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert out[1] == "A & B\n\nOne two three\n\nFour\n\nFive"
    assert out[4] == "Alone" and out[5] == out[6] == "" and out[None] == "plain"
    assert extraction.main_text(extraction.page_lines(rows[1][2]), extraction.page_lines(rows[2][2])) == "Own text"


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)] + [(300, None), (301, [1.0, None]), (302, [float("nan")]), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0")).collect()
    grid = np.floor(256 * np.array([np.float32(v) for _, v in rows[:300]], dtype=np.float64))
    expected = []
    for q in range(0, 300, 50):
        score = grid @ grid[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        expected += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, out)) == expected


def test_repeated_query_rows_count_once(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(12)], "vec_id long, embedding array<float>")
    once = rows.where("vec_id = 3")
    found = vector_search.nearest_vectors(rows, once.union(once)).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 11), (2, 10), (3, 9), (4, 8), (5, 7)]
    assert vector_search.nearest_vectors(rows.limit(0), rows.limit(0)).collect() == []
