"""Distributed helpers for whole-table orderings and global scalars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame,
    groups: list[str],
    group_order: list[Column],
    within: list[Column],
    weight: Column,
    name: str,
    apart: list[str] | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` over all rows that come before each row, as ``name``.

    Rows are ordered by ``group_order``, which only uses the columns ``groups``, and inside
    a group by ``within``. Each group's total is taken first, then running offsets over
    that small table; a window per group does the rest. Everything rests on values in the
    data, never on how rows are partitioned, so adaptive execution and repeated tasks can't
    change the result. A group must fit one task, and the table of groups another. With
    ``apart``, some of ``groups``, sums start anew at each of their values.
    """
    before = Window.partitionBy(*(apart or [])).orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*groups).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        *[F.col(g).alias(f"_{g}") for g in groups], F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*groups).orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    return local.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))


def with_positions(
    df: DataFrame, groups: list[str], group_order: list[Column], within: list[Column], name: str = "position"
) -> DataFrame:
    """Number the rows 1..n in the order that ``with_running_total`` describes."""
    numbered = with_running_total(df, groups, group_order, within, F.lit(1), name)
    return numbered.withColumn(name, F.col(name) + 1)


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery: Spark evaluates the one-row aggregate once and
    inlines the value, so no join (and no pairing of rows) takes place.
    """
    return df.select("*", *[scalars.select(c).scalar().alias(c) for c in scalars.columns])
