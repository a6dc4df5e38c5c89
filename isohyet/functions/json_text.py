"""Strict JSON checks of whole texts.

Spark's own JSON functions stop after the first value, so they pass text with anything
behind it, and they reject repeated keys, which JSON allows.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors get this module's functions by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parses(text: str | None, opening: str) -> bool:
    if not isinstance(text, str) or not text.lstrip(" \t\n\r").startswith(opening):
        return False
    try:
        json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False
    return True


@F.pandas_udf(T.BooleanType())
def is_json(texts: pd.Series) -> pd.Series:
    """Whether the whole text is one JSON value; false for NULL."""
    return pd.Series([_parses(x, "") for x in texts], dtype=bool)


@F.pandas_udf(T.BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """Whether the whole text is one JSON object; false for NULL."""
    return pd.Series([_parses(x, "{") for x in texts], dtype=bool)
