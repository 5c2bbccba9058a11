"""Analytics mart jobs: clean the inputs, compute the mart, replace its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.common import stage_tables
from touchline.plans import marts, playing
from touchline.sources.tables import warehouse_for


def _publish(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = warehouse_for(spark, source_dir)
    store.overwrite(df, "analytics", name)
    return store.read("analytics", name)


def clubs_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    clubs, games = stage_tables(spark, source_dir, "clubs", "games")
    return _publish(spark, source_dir, "clubs_stats", marts.clubs_stats(clubs, games))


def clubs_stats_corrected_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    clubs, games = stage_tables(spark, source_dir, "clubs", "games")
    return marts.clubs_stats(clubs, games, corrected_labels=True)


def player_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    appearances, clubs, players = stage_tables(spark, source_dir, "appearances", "clubs", "players")
    return _publish(spark, source_dir, "player_stats", marts.player_stats(appearances, clubs, players))


def player_stats_padded_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    appearances, clubs, players = stage_tables(spark, source_dir, "appearances", "clubs", "players")
    return marts.player_stats(appearances, clubs, players, padded=True)


def clubs_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    clubs, players, competitions, transfers = stage_tables(
        spark, source_dir, "clubs", "players", "competitions", "transfers"
    )
    mart = marts.clubs_transfers(clubs, players, competitions, transfers)
    return _publish(spark, source_dir, "clubs_transfers", mart)


def transfers_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transfer history, published unordered and returned in history order."""
    players, transfers = stage_tables(spark, source_dir, "players", "transfers")
    mart = marts.transfers_summary(players, transfers, ordered=False)
    return _publish(spark, source_dir, "transfers_summary", mart).orderBy(*marts.transfer_history_order())


def dashboard_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = stage_tables(spark, source_dir, "appearances", "players", "clubs", "competitions", "games", "player_valuations")
    return _publish(spark, source_dir, "dashboard_appearances", playing.dashboard_appearances(*inputs))
