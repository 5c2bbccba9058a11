"""The cleaning contracts of the ten football entities.

Each contract names the required columns (a row missing one is rejected), the
dedup key, the defaults for missing values, the transforms applied after the
defaults and the columns removed on the way to the stage layer.
"""

from __future__ import annotations

from touchline.functions.columns import as_timestamp, strip_leading_comma
from touchline.operators.quality import Contract

ENTITIES = (
    "competitions",
    "clubs",
    "players",
    "games",
    "club_games",
    "appearances",
    "game_lineups",
    "game_events",
    "player_valuations",
    "transfers",
)

# Default contract expiry, standing for "no known expiry".
OPEN_CONTRACT_EXPIRY = "2099-12-31 23:59:59"

CONTRACTS: dict[str, Contract] = {
    "appearances": Contract(
        entity="appearances",
        required=("appearance_id", "game_id", "player_id", "player_club_id", "competition_id"),
        key=("appearance_id",),
        drop=("player_name", "player_current_club_id"),
    ),
    "club_games": Contract(
        entity="club_games",
        required=("game_id", "club_id", "opponent_id"),
        key=("game_id",),
        defaults={
            "own_position": -1,
            "opponent_position": -1,
            "own_manager_name": "Unknown",
            "opponent_manager_name": "Unknown",
        },
    ),
    "clubs": Contract(
        entity="clubs",
        required=("club_id", "name", "domestic_competition_id"),
        key=("club_id",),
        defaults={"coach_name": "Unknown"},
        drop=(
            "total_market_value",
            "average_age",
            "foreigners_number",
            "foreigners_percentage",
            "national_team_players",
            "net_transfer_record",
            "last_season",
            "filename",
            "url",
        ),
    ),
    "competitions": Contract(
        entity="competitions",
        required=("competition_id", "name", "type", "country_id", "confederation"),
        key=("competition_id",),
        defaults={"country_name": "International", "domestic_league_code": "INT"},
        drop=("competition_code", "url"),
    ),
    "game_events": Contract(
        entity="game_events",
        required=("game_event_id", "game_id", "club_id", "player_id"),
        key=("game_event_id",),
        defaults={"description": "N/A", "player_in_id": -1, "player_assist_id": -1},
        transforms={"description": strip_leading_comma},
        drop=("date",),
    ),
    "game_lineups": Contract(
        entity="game_lineups",
        required=("game_lineups_id", "game_id", "club_id", "player_id"),
        key=("game_lineups_id",),
        defaults={"type": "Unknown", "position": "Unknown", "number": -1, "team_captain": -1},
        drop=("date", "player_name"),
    ),
    "games": Contract(
        entity="games",
        required=("game_id", "competition_id", "date", "home_club_id", "away_club_id"),
        key=("game_id",),
        defaults={
            "home_club_manager_name": "Unknown",
            "away_club_manager_name": "Unknown",
            "stadium": "Unknown",
            "referee": "Unknown",
            "attendance": -1,
        },
        drop=(
            "url",
            "home_club_formation",
            "away_club_formation",
            "home_club_name",
            "away_club_name",
            "aggregate",
            "competition_type",
        ),
    ),
    "player_valuations": Contract(
        entity="player_valuations",
        required=("player_id", "date", "market_value_in_eur"),
        drop=("current_club_id", "player_club_domestic_competition_id"),
    ),
    "players": Contract(
        entity="players",
        required=("player_id", "first_name", "last_name", "country_of_citizenship", "current_club_id"),
        key=("player_id",),
        defaults={
            "market_value_in_eur": 0,
            "height_in_cm": 0,
            "sub_position": "Unknown",
            "foot": "Unknown",
            "country_of_birth": "Unknown",
            "contract_expiration_date": OPEN_CONTRACT_EXPIRY,
        },
        transforms={"contract_expiration_date": as_timestamp},
        drop=(
            "name",
            "player_code",
            "city_of_birth",
            "agent_name",
            "image_url",
            "url",
            "current_club_domestic_competition_id",
            "current_club_name",
            "highest_market_value_in_eur",
        ),
    ),
    "transfers": Contract(
        entity="transfers",
        required=("player_id", "transfer_date", "from_club_name", "to_club_name"),
        defaults={"transfer_fee": -1, "market_value_in_eur": -1},
        drop=("transfer_season", "from_club_id", "to_club_id", "player_name"),
    ),
}

# club_games keyed by game and side, so both sides of a game survive.
CLUB_GAMES_BY_SIDE = CONTRACTS["club_games"].with_key("game_id", "club_id")

