"""History of a list that every delivery replaces: which value held from when to when.

Closed versions never change again, so they are only added to.  A delivery is compared with the open ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import TableStore

LAYER, OPEN, CLOSED = "history", "open_versions", "closed_versions"


def apply_listing(store: TableStore, listing: DataFrame, key: str, value: str, date: dt.date) -> None:
    """Merge one delivery, dated ``date``, into the store's history.

    ``listing`` has a row for each ``key`` with its ``value``.  A version is open as long as deliveries list
    the key with the same value.  One that is missing or differs is closed at ``date``, and what is new, changed
    or back again is opened.  A delivery applied again, or older than the last one, changes nothing."""
    state, name = store.state(), date.isoformat()
    if any(name <= seen for seen in state.deliveries):
        return
    listed = listing.select(key, value)
    before = store.find(LAYER, OPEN, state)
    if before is None:
        opened = store.write(listed.withColumn("valid_from", F.lit(date)), LAYER, OPEN)
        store.commit({f"{LAYER}/{OPEN}": opened}, name)
        return
    old = store.load(before).select(key, F.col(value).alias("held"), "valid_from")
    same = F.col("listed") & F.col("valid_from").isNotNull() & F.col("held").eqNullSafe(F.col(value))
    both = old.join(listed.withColumn("listed", F.lit(True)), key, "full").withColumn("same", F.coalesce(same, F.lit(False)))
    now = both.filter("listed").select(key, value, F.when(F.col("same"), F.col("valid_from")).otherwise(F.lit(date)).alias("valid_from"))
    over = both.filter("valid_from is not null and not same").select(
        key, F.col("held").alias(value), "valid_from", F.lit(date).alias("valid_to")
    )
    opened, closed = store.write(now, LAYER, OPEN), store.write(over, LAYER, CLOSED)
    earlier = store.find(LAYER, CLOSED, state)
    store.commit({f"{LAYER}/{OPEN}": opened, f"{LAYER}/{CLOSED}": earlier.plus(closed) if earlier else closed}, name)


def versions(store: TableStore) -> DataFrame:
    """Every version with its dates; ``valid_to`` is null while it is open."""
    now = store.read(LAYER, OPEN).withColumn("valid_to", F.lit(None).cast("date"))
    return store.read(LAYER, CLOSED).unionByName(now) if store.find(LAYER, CLOSED) else now


def listed_values(valuations: DataFrame, date: dt.date, years: int = 2) -> DataFrame:
    """The player list of ``date``: players valued in the ``years`` before it, at their latest value by then (the
    largest of one day)."""
    latest = valuations.filter(F.col("date") <= F.lit(date)).groupBy("player_id").agg(
        F.max(F.struct("date", F.col("market_value_in_eur").alias("market_value"))).alias("last")
    )
    since = F.add_months(F.lit(date), -12 * years)
    return latest.filter(F.col("last.date") >= since).select("player_id", "last.market_value")
