"""Decoding city configuration documents.

A document is a JSON object mapping a city key to ``{"lat": ..., "lon": ...}``.
Spark's JSON reader cannot express the validity rules (a repeated key keeps its later
entry, numbers and numeric strings are both coordinates, one bad entry rejects the whole
document), so each document is decoded by a small Arrow-batched pandas UDF; Spark still
distributes the documents and explodes the result.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOCATION_ENTRY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

DECODED_DOC = T.StructType(
    [
        T.StructField("entries", T.ArrayType(LOCATION_ENTRY)),
        T.StructField("reason", T.StringType()),
    ]
)

# Ship this module's code with the tasks that run it, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMERIC_TEXT = re.compile(r"\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*")


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _coordinate(value) -> float | None:
    """A JSON number or numeric string as float; anything else (null, bool, text) is None.

    So is a number too large for a float.
    """
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    if isinstance(value, str) and not _NUMERIC_TEXT.fullmatch(value):
        return None
    try:
        number = float(value)
    except OverflowError:
        return None
    return number if math.isfinite(number) else None


def decode_document(text: str | None) -> tuple[list[dict] | None, str | None]:
    """Decode one document: ``(entries, None)`` when valid, ``(None, reason)`` otherwise."""
    if text is None:
        return None, "missing document"
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None, "invalid JSON"
    if not isinstance(doc, dict):
        return None, "not a JSON object"
    if not doc:
        return None, "empty object"
    entries = []
    for city, spec in doc.items():
        if not isinstance(spec, dict) or "lat" not in spec or "lon" not in spec:
            return None, f"entry {city!r} lacks lat/lon"
        lat, lon = _coordinate(spec["lat"]), _coordinate(spec["lon"])
        if lat is None or lon is None:
            return None, f"entry {city!r} has a non-numeric coordinate"
        entries.append({"city": city, "lat": lat, "lon": lon})
    return entries, None


@F.pandas_udf(DECODED_DOC)
def decode_documents(texts: pd.Series) -> pd.DataFrame:
    decoded = [decode_document(t) for t in texts]
    return pd.DataFrame(
        {"entries": [d[0] for d in decoded], "reason": [d[1] for d in decoded]}
    )
