"""Joins of one key to rows where it may appear in any of several role columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_roles(rows: DataFrame, role_columns: Sequence[str], key: str) -> DataFrame:
    """One row per distinct non-NULL value among ``role_columns`` of each row, in a
    new column ``key``; the original columns stay.

    Joining the result on ``key`` equals joining on ``role_1 = k OR role_2 = k``: a
    row whose roles share a value matches once.  Unlike the OR join, which Spark can
    only plan as a nested loop, this is an equi-join."""
    roles = F.array_distinct(F.array(*[F.col(c) for c in role_columns]))
    return rows.select("*", F.explode(F.filter(roles, lambda v: v.isNotNull())).alias(key))


def either_join(dim: DataFrame, dim_key: str, rows: DataFrame, role_columns: Sequence[str]) -> DataFrame:
    """Inner join of ``dim`` to every row of ``rows`` where ``dim_key`` equals any role
    column; a row matching through several roles appears once per dim row."""
    expanded = expand_roles(rows, role_columns, "__role_key")
    return dim.join(expanded, dim[dim_key] == expanded["__role_key"]).drop("__role_key")


def split_join(rows: DataFrame, table: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """Inner join of ``rows`` to a ``table`` that has one row for each ``key``, in which no task gets more than
    about ``most`` rows of a key.

    Keys with more rows are dealt to several tasks, each of which gets the table's row.  There can be only one
    such key for every ``most`` rows, so their list is short enough to send to all tasks."""
    many = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).alias("__parts")).filter(F.col("__parts") > 1)
    part = F.coalesce(F.pmod(F.monotonically_increasing_id(), "__parts"), F.lit(0))
    dealt = rows.join(F.broadcast(many), key, "left").withColumn("__part", part).drop("__parts")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("__parts") - 1, F.lit(0))))
    copied = table.join(F.broadcast(many), key, "left").withColumn("__part", parts).drop("__parts")
    return dealt.join(copied, [key, "__part"]).drop("__part")
