"""As-of lookups by day: the latest (or next) mark for each asking day of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_by_day(
    marks: DataFrame,
    ask_days: DataFrame,
    keys: Sequence[str],
    day: str,
    value: str,
    same_day: bool = True,
    forward: bool = False,
) -> DataFrame:
    """For every distinct ``(keys, day)`` of ``ask_days``, the ``value`` of the latest
    mark on an earlier day (``forward``: the next mark on a later day), counting a
    mark on the asking day itself when ``same_day``.  Returns ``(keys, day, value)``.

    ``marks`` must hold at most one row per key and day.  Asking days are reduced to
    distinct key-days and merged with the marks by a full join, so the ordered
    window runs over at most one row per key and calendar day, however many rows
    ask; callers join the answer back to their rows by key and day."""
    keys = list(keys)
    asks = ask_days.select(*keys, day).distinct().withColumn("__ask", F.lit(True))
    merged = asks.join(marks.select(*keys, day, value), [*keys, day], "full")
    ordered = Window.partitionBy(*keys).orderBy(day)
    if forward:
        frame = ordered.rowsBetween(Window.currentRow if same_day else 1, Window.unboundedFollowing)
        found = F.first(value, ignorenulls=True).over(frame)
    else:
        frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow if same_day else -1)
        found = F.last(value, ignorenulls=True).over(frame)
    return merged.select(*keys, day, "__ask", found.alias("__found")).filter(F.col("__ask")).select(
        *keys, day, F.col("__found").alias(value)
    )
