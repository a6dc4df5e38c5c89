"""Display formatting of metrics: fixed decimals, units and placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown in place of a missing metric in display tables.
MISSING = "—"

# Shown in place of a change that has no earlier value to compare with ("no comparison
# basis"), as the dashboard's cards display it.
NO_BASIS = "sem base comparativa"

# Unit suffix of each ranking metric, written directly after the number.
METRIC_UNITS = {
    "avg_temp": "°C",
    "max_temp": "°C",
    "total_precipitation": " mm",
    "total_et0_fao_evapotranspiration": " mm",
    "avg_wind_speed_10m": " km/h",
}


def fixed(value: Column, digits: int) -> Column:
    """``value`` as a double with exactly ``digits`` decimals and no grouping; NULL stays NULL.

    ``format_number`` rounds the exact binary value half-to-even, the same rule as
    Python's and C's ``%.Nf``; its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(value.cast("double"), digits), ",", "")


def fixed_or_missing(value: Column, digits: int) -> Column:
    """Like :func:`fixed`, but a missing value shows as the placeholder."""
    return F.coalesce(fixed(value, digits), F.lit(MISSING))


def with_unit(value: Column, metric: Column, digits: int = 1) -> Column:
    """``value`` at fixed decimals followed by the unit of ``metric``; NULL stays NULL."""
    unit = F.lit(None).cast("string")
    for name, suffix in METRIC_UNITS.items():
        unit = F.when(metric == name, F.lit(suffix)).otherwise(unit)
    return F.concat(fixed(value, digits), unit)


def with_suffix_or_missing(value: Column, suffix: str, digits: int = 1) -> Column:
    """``value`` at fixed decimals followed by ``suffix``; a missing value shows as the placeholder."""
    return F.coalesce(F.concat(fixed(value, digits), F.lit(suffix)), F.lit(MISSING))


def signed_delta(value: Column, suffix: str, digits: int = 1) -> Column:
    """A change with a ``+`` only above zero, fixed decimals and ``suffix``.

    A missing or NaN change shows the no-basis phrase.
    """
    missing = value.isNull() | F.isnan(value.cast("double"))
    sign = F.when(value > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(missing, F.lit(NO_BASIS)).otherwise(
        F.concat(sign, fixed(value, digits), F.lit(suffix))
    )
