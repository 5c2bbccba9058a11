"""Sums over each row's previous n rows of the same entity, without career-long windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import top_n


def previous_rows(
    df: DataFrame,
    entity: Sequence[str],
    day: str,
    order: Sequence[str],
    values: Mapping[str, str],
    span: int,
    count_name: str = "prior_rows",
) -> DataFrame:
    """``df`` with, per row, how many of the entity's rows precede it (up to ``span``)
    and the sum of each ``values`` column over those rows (NULLs skipped, 0 when none),
    in the order ``day`` then ``order``.  ``values`` maps an output name to an input
    column.

    The ordered windows are bounded by the calendar: one per entity and day for the
    row's earlier rows on the same day, and one over one row per entity and day that
    carries the last ``span`` rows of earlier days (each day's last ``span`` rows are
    a group limit).  Each row then combines at most ``span`` entries."""
    entity, order = list(entity), list(order)
    entry = F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(values.values())])
    in_day = Window.partitionBy(*entity, day).orderBy(*order)
    rows = df.withColumn("__same_day", F.collect_list(entry).over(in_day.rowsBetween(-span, -1)))
    tails = (
        top_n(df, [*entity, day], [F.desc(c) for c in order], span, rank="__rank")
        .groupBy(*entity, day)
        .agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], entry.alias("__e")))).alias("__tail"))
        .select(*entity, day, F.transform("__tail", lambda t: t["__e"]).alias("__tail"))
    )
    by_day = Window.partitionBy(*entity).orderBy(day).rowsBetween(-span, -1)
    earlier = F.flatten(F.collect_list("__tail").over(by_day))
    carried = tails.select(
        *entity, day, F.slice(earlier, F.greatest(F.size(earlier) - span + 1, F.lit(1)), span).alias("__carry")
    )
    needed = F.greatest(F.lit(span) - F.size("__same_day"), F.lit(0))
    from_carry = F.slice("__carry", F.greatest(F.size("__carry") - needed + 1, F.lit(1)), needed)
    prior = F.concat(from_carry, F.col("__same_day"))

    def total(i: int) -> Column:
        return F.aggregate(prior, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x[f"v{i}"], F.lit(0)))

    out = rows.join(carried, [*entity, day]).withColumns(
        {count_name: F.size(prior).cast("int"), **{name: total(i) for i, name in enumerate(values)}}
    )
    return out.drop("__same_day", "__carry")
