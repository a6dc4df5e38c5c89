"""Memory of Python workers.

Spark reuses its Python workers from one job to the next, and what a task once needed tends to
stay with its process. A pipeline of many steps would add that up on every executor.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _shelf() -> dict[str, Any]:
    """The one thing that this process keeps from task to task, under its name."""
    return sys.modules.setdefault("_isohyet_kept", ModuleType("_isohyet_kept")).__dict__.setdefault("kept", {})


def kept_in_process(name: str, build: Callable[[], Any]) -> Any:
    """The object kept under ``name`` by this process, built at its first use."""
    shelf = _shelf()
    if name not in shelf:
        shelf.clear()
        shelf[name] = build()
    return shelf[name]


def map_arrow(df: DataFrame, function: Callable, schema: StructType | str, keeps: str | None = None) -> DataFrame:
    """``df.mapInArrow`` whose tasks leave their Python workers small.

    A task first drops what earlier ones kept under another name than ``keeps``. At its end, the
    process gives unused memory back to the system.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf = _shelf()
        if keeps not in shelf:
            shelf.clear()
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim is not None:
                trim(0)

    return df.mapInArrow(run, schema)
