"""Column expressions that read forecast payloads.

A payload's ``hourly`` object holds parallel lists: ``time`` and one list per measure.
Measures are parsed straight into ``decimal(18,6)``: the JSON reader converts numbers and
numeric strings alike, and FAILFAST turns any other element into a job failure instead
of a silently nulled list. Hours are parsed as text and cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.schemas import PAYLOAD_HOURLY_TYPED, PAYLOAD_HOURS


def hourly_object(raw_json: Column) -> Column:
    """The payload's ``hourly`` struct with typed measure lists, or NULL when absent or null.

    FAILFAST makes a ``time`` (or measure) value that is not a list, or a measure element
    that is neither a number nor a numeric string, fail the job rather than quietly
    nulling the payload's hours.
    """
    return F.from_json(raw_json, PAYLOAD_HOURLY_TYPED, {"mode": "FAILFAST"}).getField("hourly")


def strict_wall_clock(text: Column) -> Column:
    """Cast a payload hour such as ``2026-03-01T22:00`` to ``timestamp_ntz``.

    The hour is local wall-clock time without zone; unreadable text fails the job.
    """
    value = text.try_cast("timestamp_ntz")
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit("unreadable hour in payload: "), text)),
    ).otherwise(value)


def hour_list(raw_json: Column) -> Column:
    """Only the payload's ``hourly.time`` list (a cheaper parse when measures are not needed)."""
    return F.from_json(raw_json, PAYLOAD_HOURS, {"mode": "FAILFAST"}).getField("hourly").getField("time")
