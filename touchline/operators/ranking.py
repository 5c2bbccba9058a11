"""Ranking operators: top-n per group, gaps-and-islands runs, null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank``.

    ``row_number() <= n`` is planned as a group limit on each map task before the
    shuffle, so at most ``n`` rows per group and task move, however large a group is."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= n)


def with_run_lengths(
    df: DataFrame, hits: dict[str, Column], group: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add, for each ``name: hit`` pair, the length of the run of consecutive ``hit``
    rows ending at each row (0 on a miss), within ``group`` ordered by ``order``.

    The run length is the row's position minus the position of the latest miss at
    or before it, found in one ordered window pass; the maximum over a group is its
    longest run."""
    ordered = Window.partitionBy(*group).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = "__position"
    df = df.withColumn(position, F.row_number().over(ordered))
    runs = {}
    for name, hit in hits.items():
        last_miss = F.coalesce(F.max(F.when(~hit, F.col(position))).over(upto), F.lit(0))
        runs[name] = F.when(hit, F.col(position) - last_miss).otherwise(0)
    return df.withColumns(runs).drop(position)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL key is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, condition, how).drop(*[f"__r_{k}" for k in keys])
