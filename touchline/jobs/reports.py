"""Report jobs over lazily cleaned stage tables; nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import integrity, matches, models, network, players, playing, transfers, valuations
from touchline.jobs.common import stage_tables
from touchline.plans.contracts import ENTITIES


def _stage(spark: SparkSession, source_dir: str, *entities: str) -> list[DataFrame]:
    return stage_tables(spark, source_dir, *entities)


# Match results.


def league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.league_table(*_stage(spark, source_dir, "games", "competitions"))


def points_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.points_progression(*_stage(spark, source_dir, "games", "competitions"))


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.head_to_head(*_stage(spark, source_dir, "games"))


def home_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.home_advantage(*_stage(spark, source_dir, "games"))


def competition_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.competition_season_summary(*_stage(spark, source_dir, "games"))


def clean_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.clean_sheets(*_stage(spark, source_dir, "games"))


def biggest_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.biggest_wins(*_stage(spark, source_dir, "games"))


def winning_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.winning_streaks(*_stage(spark, source_dir, "games"))


def manager_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.manager_records(*_stage(spark, source_dir, "games"))


def referee_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.referee_summary(*_stage(spark, source_dir, "games", "appearances"))


def attendance_by_stadium(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.attendance_by_stadium(*_stage(spark, source_dir, "games"))


def club_form_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.club_form_table(*_stage(spark, source_dir, "games"))


def suspicious_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.suspicious_games(*_stage(spark, source_dir, "games"))


# Players, squads, lineups and events.


def top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.top_scorers(*_stage(spark, source_dir, "appearances"))


def player_season_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.player_season_minutes(*_stage(spark, source_dir, "appearances"))


def player_debuts(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.player_debuts(*_stage(spark, source_dir, "appearances", "players"))


def lineup_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.lineup_roles(*_stage(spark, source_dir, "game_lineups"))


def captains_by_club_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.captains_by_club_season(*_stage(spark, source_dir, "game_lineups", "games"))


def appearances_vs_lineups(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.appearances_vs_lineups(*_stage(spark, source_dir, "game_lineups", "appearances"))


def goal_events_vs_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.goal_events_vs_score(*_stage(spark, source_dir, "games", "game_events"))


def assist_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.assist_pairs(*_stage(spark, source_dir, "game_events"))


def discipline_by_club_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.discipline_by_club_season(*_stage(spark, source_dir, "appearances"))


def event_minute_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.event_minute_bands(*_stage(spark, source_dir, "game_events"))


def rolling_player_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.rolling_player_form(*_stage(spark, source_dir, "appearances"))


def squad_usage_by_club_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.squad_usage_by_club_season(*_stage(spark, source_dir, "appearances"))


def contract_expiry_by_club(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.contract_expiry_by_club(*_stage(spark, source_dir, "players"))


def nationality_mix_by_league(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.nationality_mix_by_league(*_stage(spark, source_dir, "players", "clubs", "competitions"))


def squad_market_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.squad_market_value(*_stage(spark, source_dir, "clubs", "players"))


def player_club_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.player_club_spells(*_stage(spark, source_dir, "appearances"))


def approx_teammate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.approx_teammate_counts(*_stage(spark, source_dir, "appearances"))


def approx_distinct_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.approx_distinct_players(*_stage(spark, source_dir, "appearances"))


# Valuations.


def latest_player_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuations.latest_player_valuation(*_stage(spark, source_dir, "player_valuations"))


def valuation_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuations.valuation_changes(*_stage(spark, source_dir, "player_valuations"))


def peak_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuations.peak_valuation(*_stage(spark, source_dir, "player_valuations"))


def valuation_summary_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuations.valuation_summary_by_year(*_stage(spark, source_dir, "player_valuations"))


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuations.approx_value_quantiles(*_stage(spark, source_dir, "player_valuations"))


def valuation_before_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuations.valuation_before_transfer(*_stage(spark, source_dir, "transfers", "player_valuations"))


def valuation_gain_after_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    return valuations.valuation_gain_after_transfer(*_stage(spark, source_dir, "transfers", "player_valuations"))


# Transfers.


def fee_to_value_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.fee_to_value_by_year(*_stage(spark, source_dir, "transfers"))


def club_spend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.club_spend_by_year(*_stage(spark, source_dir, "clubs", "transfers"))


def top_transfers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.top_transfers_by_year(*_stage(spark, source_dir, "transfers"))


def transfer_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.transfer_paths(*_stage(spark, source_dir, "transfers"))


def transfer_club_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.transfer_club_resolution(*_stage(spark, source_dir, "transfers", "clubs"))


def transfer_flows_between_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.transfer_flows_between_countries(*_stage(spark, source_dir, "transfers", "clubs", "competitions"))


def club_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.club_name_collisions(*_stage(spark, source_dir, "clubs"))


def similar_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return playing.similar_players(*_stage(spark, source_dir, "appearances"))


def longest_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    return playing.longest_absences(*_stage(spark, source_dir, "appearances", "games"))


def player_plus_minus(spark: SparkSession, source_dir: str) -> DataFrame:
    return playing.player_plus_minus(*_stage(spark, source_dir, "game_lineups", "game_events"))


# Integrity.


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.orphan_references(dict(zip(ENTITIES, stage_tables(spark, source_dir, *ENTITIES))))


# Transfer network.


def transfer_network_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.transfer_network_pagerank(*_stage(spark, source_dir, "transfers"))


def transfer_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.transfer_network_components(*_stage(spark, source_dir, "transfers"))


# Models.


def match_outcome_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.match_outcome_model(*_stage(spark, source_dir, "games", "appearances", "player_valuations"))


def market_value_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.market_value_model(*_stage(spark, source_dir, "players", "appearances", "player_valuations"))


def player_role_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.player_role_clusters(*_stage(spark, source_dir, "appearances", "game_lineups"))
