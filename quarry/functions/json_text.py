"""JSON found in model replies and run outputs: the steps that run in Python.

Spark's JSON readers are lenient in ways that matter here (``try_parse_json`` accepts trailing
text, ``from_json`` reads a nested object into a string field as raw text), while the checks need
strict RFC 8259 parsing, a scan for the first balanced object, Python-typed normalisation and
exact value equality.  Those run in Arrow-batched pandas UDFs over the reply and run tables; all
text clean-up before and all comparisons after stay in JVM expressions.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_loads(text: str):
    """Parse one RFC 8259 JSON text (NaN and Infinity rejected); raise ValueError otherwise."""
    return json.loads(text, parse_constant=_reject_constant)


# A brace that can open an object: a name or the closing brace follows.
_OPENING = re.compile(r'\{(?=[ \t\n\r]*["}])')


def first_object(text: str) -> str | None:
    """The whole text if it is a JSON object, else the first part from a ``{`` on that is one.

    A text with an object nested too deeply to be read has none.
    """
    decoder, last = json.JSONDecoder(parse_constant=_reject_constant), text.rfind("}")
    for opening in _OPENING.finditer(text, 0, last + 1):
        try:
            return text[opening.start():decoder.raw_decode(text, opening.start())[1]]
        except ValueError:
            continue
        except RecursionError:
            return None
    return None


def storable(text: str) -> str:
    """The text with U+FFFD for halves of a character, which JSON escapes can give and no table can hold."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


_NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?\s*", re.IGNORECASE)


def answer_text(value) -> str:
    """A reply value as trimmed text: strings as they are, null as '', anything else as JSON."""
    if value is None:
        return ""
    return storable(value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)).strip()


def confidence(value) -> float:
    """A finite number or a plain decimal string; everything else, booleans included, is 0."""
    match value:
        case bool():
            return 0.0
        case int() | float():
            digits = repr(value)
        case str():
            digits = value
        case _:
            return 0.0
    number = float(digits) if _NUMBER.fullmatch(digits) else 0.0
    return number if math.isfinite(number) else 0.0


def flag(value) -> bool:
    """Booleans as they are, numbers unless zero, and the usual words for yes."""
    match value:
        case str():
            return value.strip().lower() in ("1", "true", "yes", "y", "t")
        case int() | float():
            return value != 0
    return False


def citation_list(value) -> list[str]:
    """Non-blank citations; a single value counts as a list of one."""
    return [text for text in map(answer_text, value if isinstance(value, list) else [value]) if text]


def json_equal(a, b) -> bool:
    """Equality of parsed JSON: arrays in order, objects by key, numbers by value, booleans
    never equal to numbers, and a null never equal to anything."""
    if a is None or b is None:
        return False
    if isinstance(a, bool) or isinstance(b, bool):
        return isinstance(a, bool) and isinstance(b, bool) and a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b and not (isinstance(a, float) and math.isnan(a))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(json_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(json_equal(a[k], b[k]) for k in a)
    return type(a) is type(b) and a == b


# Ship this module's code with the UDFs instead of importing it on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OBJECT_SCHEMA = StructType([StructField("kind", StringType()), StructField("payload", StringType())])


@F.pandas_udf(_OBJECT_SCHEMA)
def reply_object(text: pd.Series) -> pd.DataFrame:
    """Classify cleaned reply text: empty, json (with the object text) or plain."""
    kinds, payloads = [], []
    for t in text:
        if t is None:
            kinds.append("failed")
            payloads.append(None)
        elif t == "":
            kinds.append("empty")
            payloads.append(None)
        else:
            obj = first_object(t)
            kinds.append("json" if obj is not None else "plain")
            payloads.append(obj if obj is not None else t)
    return pd.DataFrame({"kind": kinds, "payload": payloads})


_ANSWER_SCHEMA = StructType([
    StructField("has_answer", BooleanType()),
    StructField("answer", StringType()),
    StructField("citations", ArrayType(StringType())),
    StructField("confidence", DoubleType()),
    StructField("insufficient", BooleanType()),
    StructField("object_json", StringType()),
])


@F.pandas_udf(_ANSWER_SCHEMA)
def answer_fields(payload: pd.Series) -> pd.DataFrame:
    """Typed fields of a JSON answer object; has_answer is false without an ``answer`` key."""
    rows = []
    for p in payload:
        obj = strict_loads(p) if p is not None else None
        if not isinstance(obj, dict) or "answer" not in obj:
            rows.append((False, None, [], 0.0, True, None))
            continue
        rows.append((True, answer_text(obj.get("answer")), citation_list(obj.get("citations")),
                     confidence(obj.get("confidence")), flag(obj.get("insufficient_evidence")),
                     storable(json.dumps(obj, ensure_ascii=False))))
    return pd.DataFrame(rows, columns=["has_answer", "answer", "citations", "confidence", "insufficient",
                                       "object_json"])


@F.pandas_udf(StringType())
def verdict_value(payload: pd.Series) -> pd.Series:
    """The ``verdict`` value of a JSON object as text ('' for null); NULL when there is no key."""
    out = []
    for p in payload:
        obj = strict_loads(p) if p is not None else None
        if isinstance(obj, dict) and "verdict" in obj:
            out.append(answer_text(obj["verdict"]))
        else:
            out.append(None)
    return pd.Series(out, dtype=object)


_OUTPUT_SCHEMA = StructType([StructField("parses", BooleanType()), StructField("equals", BooleanType())])


@F.pandas_udf(_OUTPUT_SCHEMA)
def output_json_checks(output: pd.Series, expected: pd.Series) -> pd.DataFrame:
    """Does the trimmed output parse as one JSON value, and does it equal the expected JSON?"""
    parses, equals = [], []
    for o, e in zip(output, expected):
        try:
            value = strict_loads((o or "").strip())
            ok = True
        except (ValueError, RecursionError):
            value, ok = None, False
        parses.append(ok)
        if ok and e is not None:
            try:
                equals.append(json_equal(value, strict_loads(e)))
            except ValueError:
                equals.append(False)
        else:
            equals.append(None)
    return pd.DataFrame({"parses": parses, "equals": equals})
