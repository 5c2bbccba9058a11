"""Cleaning jobs: raw table in, stage table and reject set out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.quality import Contract
from touchline.plans.contracts import CLUB_GAMES_BY_SIDE, CONTRACTS, ENTITIES
from touchline.jobs.common import published, stage_tables
from touchline.plans.stage import KEYED_ENTITIES, duplicate_keys, reject_counts, run_stage
from touchline.plans.recovery import recover_appearances
from touchline.sources.tables import TableStore, source_table, warehouse_for


def publish_stage(spark: SparkSession, source_dir: str, contract: Contract, table: str | None = None) -> DataFrame:
    """Clean one raw table, quarantine its rejects, replace its stage table and
    return the stage table as written.  Nothing is rewritten when the raw table and the
    rules are those of the last run."""
    store, name = published(spark, source_dir, contract, table)
    return store.read("stage", name)


def stage_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["appearances"])


def stage_club_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["club_games"])


def stage_club_games_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """club_games cleaned with the (game_id, club_id) key, keeping both sides."""
    return publish_stage(spark, source_dir, CLUB_GAMES_BY_SIDE, "club_games_by_side_stage")


def stage_clubs(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["clubs"])


def stage_competitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["competitions"])


def stage_game_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["game_events"])


def stage_game_lineups(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["game_lineups"])


def stage_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["games"])


def stage_player_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["player_valuations"])


def stage_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["players"])


def stage_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_stage(spark, source_dir, CONTRACTS["transfers"])


def recover_rejected_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw appearances into a stage table of their own, then repair and return those that were rejected."""
    raw = source_table(spark, source_dir, "appearances")
    store = TableStore(spark, f"{warehouse_for(spark, source_dir).root}/recovered")
    run_stage(store, raw, CONTRACTS["appearances"])
    return recover_appearances(store, raw.schema, *stage_tables(spark, source_dir, "games", "game_lineups"))


def stage_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity: raw rows, rows rejected for missing values, repeated keys removed
    and stage rows."""
    return reject_counts({e: source_table(spark, source_dir, e) for e in ENTITIES})


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per keyed entity: repeated keys among valid raw rows, split into exact copies
    and conflicting versions."""
    frames = [duplicate_keys(source_table(spark, source_dir, e), CONTRACTS[e]) for e in KEYED_ENTITIES]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
