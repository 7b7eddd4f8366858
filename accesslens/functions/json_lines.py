"""Classification of raw JSON log lines.

Spark's JSON reader is lenient (it accepts trailing text after an object and
has no notion of integer versus fractional JSON numbers). Validating raw
lines needs the exact JSON kinds, so a small Arrow-batched helper parses each
line with Python's ``json`` module; the grouping and counting around it stay
in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions._util import as_col

# JSON kinds reported for a value.
KINDS = ("string", "integer", "number", "boolean", "object", "array", "null")

# Line classification, first that applies.
REASONS = ("not_json", "not_object", "bad_type", "no_time", "ok")

# Lines whose fields are held as Python objects at once.
PARSED_LINES = 200

# Integer fields of a request line: top-level and inside ``properties``.
INTEGER_FIELDS = ("durationMs",)
INTEGER_PROPERTIES = ("responseBodySize", "serverLatencyMs")


def clean_line(line: Column | str) -> Column:
    """Line text without a leading byte-order mark and a trailing CR."""
    return F.regexp_replace(F.regexp_replace(as_col(line), "^﻿", ""), "\r$", "")


def is_blank(line: Column | str) -> Column:
    """Empty or only white space once BOM and trailing CR are removed."""
    return F.coalesce(clean_line(line).rlike(r"^[\s\p{Z}]*$"), F.lit(True))


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _load(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"


def _strip(text: str) -> str:
    if text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    return text


def classify_text(text: str | None) -> str:
    """Reason for one raw line (see ``REASONS``); blank lines give 'blank'."""
    if text is None:
        return "blank"
    text = _strip(text)
    if not text.strip():
        return "blank"
    try:
        value = _load(text)
    except (ValueError, RecursionError):
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    props = value.get("properties")
    checks = [value.get(f) for f in INTEGER_FIELDS]
    if isinstance(props, dict):
        checks += [props.get(f) for f in INTEGER_PROPERTIES]
    if any(v is not None and _kind(v) != "integer" for v in checks):
        return "bad_type"
    if value.get("time") is not None and not isinstance(value["time"], str):
        return "bad_type"
    if value.get("time") is None:
        return "no_time"
    return "ok"


def field_kinds_of_text(text: str | None) -> list[dict] | None:
    """(field path, kind) of every key of a JSON-object line, nested object
    keys joined with '.'; None when the line is not a JSON object."""
    if text is None:
        return None
    try:
        value = _load(_strip(text))
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    out: dict[str, str] = {}
    stack = [("", value)]
    while stack:
        prefix, obj = stack.pop()
        for key, item in obj.items():
            path = prefix + key
            out.setdefault(path, _kind(item))
            if isinstance(item, dict):
                stack.append((path + ".", item))
    return [{"field": k, "kind": v} for k, v in out.items()]


@F.pandas_udf(T.StringType())
def line_reason(lines: pd.Series) -> pd.Series:
    """Arrow-batched ``classify_text``."""
    return lines.map(classify_text)


FIELD_KINDS_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())])
)


@F.arrow_udf(FIELD_KINDS_TYPE)
def line_field_kinds(lines: pa.Array) -> pa.Array:
    """Arrow-batched ``field_kinds_of_text``.

    Only a few lines at a time are held as Python objects, which take many
    times the memory of their Arrow form.
    """
    kind = pa.list_(pa.struct([("field", pa.string()), ("kind", pa.string())]))
    starts = range(0, max(len(lines), 1), PARSED_LINES)
    return pa.concat_arrays([pa.array(map(field_kinds_of_text, lines.slice(at, PARSED_LINES).to_pylist()), type=kind) for at in starts])


# Ship this module's code with the UDFs, so Python workers need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
