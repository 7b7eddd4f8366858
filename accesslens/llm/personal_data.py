"""Find and redact personal data with column expressions only.

Addresses and numbers with a checkable format are found by pattern. Everything
else starts as a candidate: any long run of letters and digits that could be a key,
token or password, and any shorter value assigned to such a word. Boosted trees judge a candidate by its format and by
what stands before it. They learn from the corpus itself: candidates after a
word such as ``token =`` are positive, plain words are negative, and the score
threshold is calibrated on candidates held out of training.

The trees are turned into a column expression, so a document is read once and
never leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.staging import staged, stored

# The last repetition of each pattern is possessive: it gives the same matches
# without a stack frame per repetition.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = "secret"
KINDS = [*PATTERNS, SECRET]
CANDIDATE = r"[A-Za-z0-9_/+-]{12,}+"
CUE = r"(?i)(?:token|passw(?:or)?d|secret|api.?key|credential)\W{1,5}$"
# A value with a digit that CANDIDATE does not find at its start, as in "password: abc123".
ASSIGNED = r"(?i)(?:token|passw(?:or)?d|secret|api.?key|credential)(?=\W{0,4}[:=])\W{1,5}(?<![^\s\"':=])((?![a-z0-9_/+-]{12})(?=[^\s0-9]*[0-9])[^\s\"'<>,;()]{3,}[^\s\"'<>,;().:?])"
CONTEXT_CHARS = 24
BLOCK_ITEMS = 128
FALSE_SHARE = 0.001  # of plain words may pass the calibrated threshold
FEATURES = ["length", "digits", "capitals", "hexadecimal", "switches", "assigned", "cued"]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(items: Column) -> Column:
    """The array ``items`` cut into arrays of at most BLOCK_ITEMS."""
    last = lambda own: F.floor(F.greatest(F.size(own) - 1, F.lit(0)) / BLOCK_ITEMS).cast("int")
    return _bound(items, lambda own: F.transform(F.sequence(F.lit(0), last(own)), lambda b: F.slice(own, b * BLOCK_ITEMS + 1, BLOCK_ITEMS)))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of ints, all numbers before it combined, from 0.

    An array cannot grow in place, so that one pass would copy it for every
    number. Blocks are combined on their own first, and then with each other.
    """

    def passed(own: Column) -> Column:
        step = lambda state, x: F.struct(combine(state["all"], x).alias("all"), F.concat(state["before"], F.array(state["all"])).alias("before"))
        return F.aggregate(own, F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before")), step)

    def joined(blocks: Column) -> Column:
        earlier = passed(F.transform(blocks, lambda b: b["all"]))["before"]
        return F.flatten(F.zip_with(blocks, earlier, lambda b, e: F.transform(b["before"], lambda x: combine(e, x))))

    return _bound(F.transform(in_blocks(numbers), passed), joined)


def found_spans(text: Column, pattern: str) -> Column:
    """array<struct<start, end, value, gap>> of all matches, in characters, end exclusive.

    ``gap`` is the text between a match and the one before it.
    """
    size = lambda x: F.length(x).cast("int")
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda g, v: F.struct(g.alias("gap"), v.alias("value")))

    def placed(own: Column) -> Column:
        begins = running(F.transform(own, lambda p: size(p["gap"]) + size(p["value"])), lambda a, b: a + b)

        def span(piece: Column, begin: Column) -> Column:
            start = begin + size(piece["gap"])
            return F.struct(start.alias("start"), (start + size(piece["value"])).alias("end"), piece["value"].alias("value"), piece["gap"].alias("gap"))

        return F.zip_with(own, begins, span)

    # The last piece is what follows the last match.
    return _bound(F.filter(pieces, lambda p: p["value"].isNotNull()), placed)


def outside(spans: Column, checked: Column) -> Column:
    """The ``spans`` that are not wholly inside one of the ``checked`` ones."""
    # Those of one kind are sorted and do not overlap, so that a binary search
    # finds the last one that starts no later than a span.
    steps = F.array(*(F.lit(1 << i) for i in range(28, -1, -1)))

    def inside(own: Column, span: Column) -> Column:
        step = lambda at, n: F.when(F.get(own, at + n - 1)["start"] <= span["start"], at + n).otherwise(at)
        return F.coalesce(F.get(own, F.aggregate(steps, F.lit(0), step) - 1)["end"] >= span["end"], F.lit(False))

    kinds = F.array(*(F.lit(k) for k in range(len(PATTERNS))))
    by_kind = _bound(checked, lambda all_: F.transform(kinds, lambda k: F.filter(all_, lambda c: c["kind"] == k)))
    filled = F.filter(by_kind, lambda own: F.size(own) > 0)
    return _bound(filled, lambda groups: F.filter(spans, lambda s: ~F.exists(groups, lambda own: inside(own, s))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    reverse = F.reverse(_digits(value))
    digit = lambda i: F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), lambda sum_, i: sum_ + digit(i) - F.when(digit(i) > 9, 9).otherwise(0)) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & _passes_luhn(v),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def checked_spans(text: Column) -> Column:
    """array<struct<start, end, kind>> of the kinds with a checkable format; ``kind`` is a place in KINDS."""
    none = F.array().cast("array<struct<start:int,end:int,kind:int>>")

    def of_kind(kind: str, possible: Column) -> Column:
        valid = F.filter(found_spans(text, PATTERNS[kind]), lambda s: CHECKS[kind](s["value"]))
        named = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind")))
        return F.when(possible, named).otherwise(none)

    digit = text.rlike("[0-9]")
    return F.concat(of_kind("email", text.contains("@")), of_kind("ip", digit), of_kind("card", digit), of_kind("phone", text.contains("+")))


def candidates(text: Column, checked: Column) -> Column:
    """Candidate spans that are not wholly inside a ``checked`` one, with their features as doubles."""

    def share(value: Column, characters: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{characters}]", "")) / F.length(value)

    def described(span: Column) -> Column:
        value, before = span["value"], span["before"]
        features = [
            F.length(value),
            share(value, "0-9"),
            share(value, "A-Z"),
            value.rlike("^[0-9a-fA-F]+$"),
            F.size(F.regexp_extract_all(value, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]"), F.lit(0))) / F.length(value),
            before.rlike(r"[=:]\s*[\"']?$"),
            before.rlike(CUE),
        ]
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), value.alias("value"), *(f.cast("double").alias(n) for f, n in zip(features, FEATURES, strict=True)))

    def with_context(start: Column, end: Column, value: Column, before: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"), F.right(before, F.lit(CONTEXT_CHARS)).alias("before"))

    def run(own: Column, span: Column, place: Column) -> Column:
        previous = F.coalesce(F.get(own, place - 1)["value"], F.lit(""))
        return with_context(span["start"], span["end"], span["value"], F.concat(previous, span["gap"]))

    def value_only(span: Column) -> Column:
        value = F.regexp_extract(span["value"], ASSIGNED, 1)
        return with_context(span["end"] - F.length(value), span["end"], value, F.left(span["value"], F.length(span["value"]) - F.length(value)))

    runs = _bound(found_spans(text, CANDIDATE), lambda own: F.transform(own, lambda s, i: run(own, s, i)))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    spans = F.concat(runs, F.when(text.rlike(ASSIGNED), F.transform(found_spans(text, ASSIGNED), value_only)).otherwise(none))
    return F.transform(outside(spans, checked), described)


def tree_expression(model: GBTClassificationModel) -> Callable[[Column], Column]:
    """The margin of a boosted model as an expression over a struct of FEATURES."""

    def branch(node, span: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(span[FEATURES[split.featureIndex()]] <= float(split.threshold()), branch(node.leftChild(), span)).otherwise(branch(node.rightChild(), span))

    def margin(span: Column) -> Column:
        trees = [branch(tree._java_obj.rootNode(), span) * float(w) for tree, w in zip(model.trees, model.treeWeights, strict=True)]
        return sum(trees[1:], trees[0])

    return margin


def train_secret_filter(texts: DataFrame) -> Callable[[Column], Column]:
    """A condition on candidates that marks secrets, learned from all candidates of ``texts``.

    Without positive or without negative candidates, the words before a candidate decide.
    """
    possible = texts.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(ASSIGNED))
    checked = possible.select("text", checked_spans(F.col("text")).alias("checked"))
    found = checked.select(F.explode(candidates(F.col("text"), F.col("checked"))).alias("span")).select("span.*")
    label = F.when((F.col("cued") == 1) & F.col("value").rlike("[0-9]"), 1.0).when(~F.col("value").rlike("[0-9]") & (F.col("cued") == 0), 0.0)
    labelled = found.select(*FEATURES, label.alias("label"), (F.pmod(F.xxhash64("value"), F.lit(4)) == 0).alias("held_out")).where("label is not null")
    # Words look much alike, so that candidates with the same features make one row with their number as its weight.
    counted = staged(labelled.groupBy(*FEATURES, "label", "held_out").agg(F.count("*").cast("double").alias("weight")), "candidates")
    told = lambda span: (span["cued"] == 1) & span["value"].rlike("[0-9]")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counted.where("not held_out"))
    if rows.select("label").distinct().count() < 2:
        return told
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=5, weightCol="weight").fit(rows.select("features", "label", "weight"))
    margin = tree_expression(model)
    judged = counted.where("held_out and label = 0").select(margin(F.struct(*FEATURES)).alias("margin"), F.col("weight").cast("long").alias("weight"))
    limit = judged.agg(F.percentile("margin", 1 - FALSE_SHARE, F.col("weight"))).first()[0]
    threshold = max(0.0, limit or 0.0)
    return lambda span: told(span) | (margin(span) > threshold)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (with a text column) plus ``spans``: array<struct<start, end, kind>> by start and kind.

    Positions count characters and ends are exclusive; ``kind`` is a place in
    KINDS. Spans of different kinds may overlap. NULL and empty texts have none.
    """
    is_secret = train_secret_filter(docs.select(F.coalesce("text", F.lit("")).alias("text")))
    text = F.coalesce("text", F.lit(""))
    checked = checked_spans(text)
    secrets = F.transform(F.filter(candidates(text, F.col("spans")), is_secret), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(SECRET)).alias("kind")))
    plausible = text.rlike("[0-9]")
    with_checked = docs.withColumn("spans", F.when(text.rlike("[0-9@]"), checked).otherwise(F.array().cast("array<struct<start:int,end:int,kind:int>>")))
    all_spans = F.when(plausible, F.concat("spans", secrets)).otherwise(F.col("spans"))
    by_start = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return with_checked.withColumn("spans", by_start(all_spans))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    reached = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    pieces = F.zip_with(spans, reached, lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))

    def replaced(block: Column) -> Column:
        # Short pieces are cut from the block's own part of the text, as a cut counts characters from the beginning.
        first, last = F.element_at(block, 1)["at"], F.element_at(block, -1)["start"]
        part = F.substring(text, first + 1, F.greatest(last - first, F.lit(0)))
        piece = lambda own, p: F.concat(F.substring(own, p["at"] - first + 1, p["start"] - p["at"]), F.element_at(names, p["kind"] + 1))
        return _bound(part, lambda own: F.array_join(F.transform(F.filter(block, lambda p: p["start"] >= p["at"]), lambda p: piece(own, p)), ""))

    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(in_blocks(pieces), replaced), ""), rest)).otherwise(text)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the name of its kind."""
    found = personal_spans(docs.select(F.struct("*").alias("row"), "text"))
    clean = redacted(F.col("text"), F.col("spans"))
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every stored document: counts by kind and all spans."""
    found = personal_spans(stored(spark, tables_dir, "documents").select("doc_id", "text"))
    names = F.array(*(F.lit(k) for k in KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] != KINDS.index(SECRET))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
