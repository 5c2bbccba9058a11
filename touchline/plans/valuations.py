"""Market valuation reports over stage player valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.asof import as_of_by_day

VALUE = "market_value_in_eur"


def daily_values(valuations: DataFrame) -> DataFrame:
    """One row per player and date with the largest value recorded that day."""
    return valuations.groupBy("player_id", "date").agg(F.max(VALUE).alias("value"))


def latest_player_valuation(valuations: DataFrame) -> DataFrame:
    """Per player: first and latest valuation date, the latest value (largest on the
    latest date) and the number of valuations.

    Values are first reduced to one per player and day, so the latest value is a
    ``max_by`` over unique dates; both steps are hash aggregates."""
    days = valuations.groupBy("player_id", "date").agg(F.max(VALUE).alias("value"), F.count(F.lit(1)).alias("n"))
    return days.groupBy("player_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("latest_date"),
        F.max_by("value", "date").alias("latest_value"),
        F.sum("n").alias("valuations"),
    )


def valuation_changes(valuations: DataFrame) -> DataFrame:
    """Per player and valuation date: the value, the previous value and the absolute
    and relative change."""
    by_date = Window.partitionBy("player_id").orderBy("date")
    days = daily_values(valuations)
    previous_value = F.lag("value").over(by_date)
    change = F.col("value") - F.col("previous_value")
    return (
        days.select(
            "player_id", "date", "value", F.lag("date").over(by_date).alias("previous_date"), previous_value.alias("previous_value")
        )
        .withColumn("change", change)
        .withColumn("pct_change", F.try_divide(F.col("change"), F.nullif(F.col("previous_value"), F.lit(0.0))))
    )


def peak_valuation(valuations: DataFrame) -> DataFrame:
    """Per player: the highest value, the first date it was reached, the latest value
    and the fall from peak to latest.

    Daily values are hash-aggregated per player; the peak date is the earliest day
    whose value equals the player's peak, found by joining the peak back."""
    days = daily_values(valuations)
    summary = days.groupBy("player_id").agg(
        F.max("value").alias("peak_value"), F.max_by("value", "date").alias("latest_value")
    )
    peak_days = (
        days.join(summary.select("player_id", F.col("peak_value").alias("value")), ["player_id", "value"])
        .groupBy("player_id")
        .agg(F.min("date").alias("peak_date"))
    )
    return summary.join(peak_days, "player_id").select(
        "player_id",
        "peak_value",
        "peak_date",
        "latest_value",
        (F.col("peak_value") - F.col("latest_value")).alias("drop_from_peak"),
    )


def exact_medians(yearly: DataFrame, bounds: DataFrame) -> DataFrame:
    """Exact median of ``v`` per ``year``, ranking only the values near the middle.

    ``bounds`` holds two guesses per year, ``lo`` <= ``hi``, that should enclose the
    middle values.  Counting decides which of the three ranges (below, between,
    above) really hold the middle ranks, and only values of these are ranked.  A
    poor guess therefore costs time but never changes the result.  NULL values are
    left out.  ``bounds`` is broadcast: one row per calendar year."""
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    ranges = yearly.filter(v.isNotNull()).join(F.broadcast(bounds), "year").select(
        "year", "v", F.when(v < lo, 0).when(v <= hi, 1).otherwise(2).alias("range")
    )
    counts = ranges.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("range") == 0).alias("below"),
        F.count_if(F.col("range") < 2).alias("up_to_hi"),
    )

    def range_of(rank: str):
        return F.when(F.col(rank) <= F.col("below"), 0).when(F.col(rank) <= F.col("up_to_hi"), 1).otherwise(2)

    middle = (
        counts.withColumns(
            {"lower_rank": F.floor((F.col("n") + 1) / 2), "upper_rank": F.floor(F.col("n") / 2) + 1}
        )
        .withColumns({"first": range_of("lower_rank"), "last": range_of("upper_rank")})
        .withColumn(
            "skipped", F.when(F.col("first") == 0, 0).when(F.col("first") == 1, F.col("below")).otherwise(F.col("up_to_hi"))
        )
        .select("year", "lower_rank", "upper_rank", "first", "last", "skipped")
    )
    running = Window.partitionBy("year").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        ranges.join(F.broadcast(middle), "year")
        .filter(F.col("range").between(F.col("first"), F.col("last")))
        .groupBy("year", "v", "lower_rank", "upper_rank", "skipped")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("rank", F.col("skipped") + F.sum("copies").over(running))
    )
    lower = F.min(F.when(F.col("rank") >= F.col("lower_rank"), v))
    upper = F.min(F.when(F.col("rank") >= F.col("upper_rank"), v))
    return ranked.groupBy("year").agg(((lower + upper) / 2).alias("median_value"))


def valuation_summary_by_year(valuations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per calendar year: valuations, distinct players, exact mean and exact median.

    A quantile sketch (rank error about n / ``accuracy``) guesses two values around
    the middle, and :func:`exact_medians` ranks the few values between them."""
    margin = 4.0 / accuracy
    yearly = valuations.select("player_id", F.year("date").alias("year"), F.col(VALUE).alias("v"))
    around = F.percentile_approx("v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy)
    bounds = yearly.groupBy("year").agg(around.alias("b")).select("year", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    summary = yearly.groupBy("year").agg(
        F.count(F.lit(1)).alias("valuations"),
        F.count_distinct("player_id").alias("players"),
        F.avg("v").alias("mean_value"),
    )
    return summary.join(exact_medians(yearly, bounds), "year")


def approx_value_quantiles(
    valuations: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Per calendar year: approximate 10th, 50th and 90th percentile of values and the
    exact number of valuations.

    A bounded-memory quantile sketch proposes a value per quantile; one more
    aggregation counts, for each proposal, the values at or below it and below it,
    and the next smaller value is taken instead when its rank is closer to the
    target, which keeps runs of tied values from pushing the rank past the target.
    The proposals, a few rows per calendar year, are broadcast to the values."""
    yearly = valuations.select(F.year("date").alias("year"), F.col(VALUE).alias("v"))
    sketch = yearly.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(quantiles), accuracy).alias("q")
    )
    proposals = sketch.select("year", "n", F.posexplode("q").alias("i", "proposal")).withColumn(
        "target", F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1) * F.col("n")
    )
    ranked = (
        yearly.join(F.broadcast(proposals), "year")
        .groupBy("year", "n", "i", "target", "proposal")
        .agg(
            F.count_if(F.col("v") <= F.col("proposal")).alias("at_or_below"),
            F.count_if(F.col("v") < F.col("proposal")).alias("below"),
            F.max(F.when(F.col("v") < F.col("proposal"), F.col("v"))).alias("previous"),
        )
    )
    closer = F.col("previous").isNotNull() & (
        F.abs(F.col("below") - F.col("target")) < F.abs(F.col("at_or_below") - F.col("target"))
    )
    chosen = ranked.select("year", "n", "i", F.when(closer, F.col("previous")).otherwise(F.col("proposal")).alias("p"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    return (
        chosen.groupBy("year")
        .agg(F.first("n").alias("valuations"), *[F.max(F.when(F.col("i") == k, F.col("p"))).alias(name) for k, name in enumerate(names)])
        .select("year", "valuations", *names)
    )


def _daily_marks(valuations: DataFrame, day: str = "day") -> DataFrame:
    """One mark per player and day: the date and the largest value of that day."""
    return daily_values(valuations).select(
        "player_id",
        F.col("date").alias(day),
        F.struct(F.col("date").alias("valuation_date"), F.col("value").alias("valuation_eur")).alias("mark"),
    )


def valuation_before_transfer(transfers: DataFrame, valuations: DataFrame) -> DataFrame:
    """For every transfer row, the player's latest valuation on or before the transfer
    date (largest value that day), or NULLs when there is none.

    An as-of lookup by day (no range join, no pairs): the transfer days of each
    player are merged with the player's daily valuations, the latest valuation up
    to each day is found, and the answer is joined back to the transfer rows."""
    asked = transfers.select("player_id", F.col("transfer_date").alias("day"))
    found = as_of_by_day(_daily_marks(valuations), asked, ["player_id"], "day", "mark")
    return (
        transfers.join(found.withColumnRenamed("day", "transfer_date"), ["player_id", "transfer_date"], "left")
        .select(
            "player_id",
            "transfer_date",
            "from_club_name",
            "to_club_name",
            F.col("transfer_fee").cast("bigint").alias("transfer_fee"),
            F.col("mark.valuation_date").alias("valuation_date"),
            F.col("mark.valuation_eur").alias("valuation_eur"),
        )
    )


def valuation_gain_after_transfer(transfers: DataFrame, valuations: DataFrame, after_days: int = 365) -> DataFrame:
    """For every transfer row, the player's latest valuation on or before the transfer
    date and the first valuation at least ``after_days`` days later, with the change
    between them (NULL when either is missing).

    Both are as-of lookups by day over the player's daily valuations: backwards from
    the transfer date, and forwards from the transfer date plus ``after_days``."""
    before = valuation_before_transfer(transfers, valuations).withColumn(
        "later", F.date_add("transfer_date", after_days)
    )
    asked = before.select("player_id", F.col("later").alias("day"))
    ahead = as_of_by_day(_daily_marks(valuations), asked, ["player_id"], "day", "mark", forward=True)
    return (
        before.join(ahead.withColumnRenamed("day", "later"), ["player_id", "later"], "left")
        .select(
            "player_id",
            "transfer_date",
            "from_club_name",
            "to_club_name",
            "transfer_fee",
            F.col("valuation_eur").alias("value_before"),
            F.col("mark.valuation_eur").alias("value_after"),
            (F.col("mark.valuation_eur") - F.col("valuation_eur")).alias("value_change"),
        )
    )
