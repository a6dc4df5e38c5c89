"""Exact text of a payload's hourly lists.

Spark's JSON functions re-render numbers (``0.40`` becomes ``0.4``), which is fine for
typed layers but not for an audit view that must show each element as written. Here
tasks decode the body with numbers kept as their source text and return the hour
list and the eight measure lists, one payload per row. Decoded lists take many times the
room of their text, so a task holds those of a few payloads only; the typed hourly layer
does not use this.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from isohyet.schemas import MEASURES

# Ship this module's code with the tasks that run it, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTS = ["time"] + MEASURES

# Text of the bodies that a task decodes at once.
DECODED_BYTES = 1 << 20


def _element_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def payload_lists(text: str | None) -> dict[str, list | None]:
    """The nine lists of one body; a list is None when ``hourly`` or the key is absent or null."""
    out: dict[str, list | None] = {name: None for name in LISTS}
    if text is None:
        return out
    doc = json.loads(text, parse_float=str, parse_int=str)
    hourly = doc.get("hourly") if isinstance(doc, dict) else None
    if not isinstance(hourly, dict):
        return out
    for name in LISTS:
        value = hourly.get(name)
        if isinstance(value, list):
            out[name] = [_element_text(v) for v in value]
    return out


def decoded_batches(batches: Iterator[pa.RecordBatch], body: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small parts, with their nine lists in place of ``body``."""
    for batch in batches:
        kept = [c for c in batch.schema.names if c != body]
        sizes = pc.fill_null(pc.binary_length(batch[body]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // DECODED_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            part = batch.slice(start, end - start)
            decoded = [payload_lists(b.as_py()) for b in part[body]]
            lists = [pa.array([d[n] for d in decoded], pa.list_(pa.string())) for n in LISTS]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], *lists], [*kept, *LISTS])


def with_payload_lists(payloads: DataFrame, body: str) -> DataFrame:
    """Put the nine lists, elements as written, in place of the column ``body``."""
    kept = [f for f in payloads.schema.fields if f.name != body]
    lists = [T.StructField(n, T.ArrayType(T.StringType())) for n in LISTS]
    return payloads.mapInArrow(lambda batches: decoded_batches(batches, body), T.StructType([*kept, *lists]))
