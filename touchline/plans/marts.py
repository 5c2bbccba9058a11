"""The four analytics marts over stage tables.

Joins of a club to rows where it plays either role are written as role
expansion: the distinct club ids (or names) of a row are exploded into one key
column and the rows are aggregated by that key before the club table is joined.
That keeps the join an equi-join (hash or sort-merge, never a nested loop), a
club on both sides of a row is matched once, and a hot club is pre-aggregated
on the map side before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import full_name, half_up_ratio, season_label
from touchline.operators.joins import expand_roles, split_join


def clubs_stats(clubs: DataFrame, games: DataFrame, corrected_labels: bool = False) -> DataFrame:
    """Per club and season: matches, goals scored and conceded by role, wins, draws,
    losses and the win fraction (wins / matches, half up to two places).

    By default ``goals_conceded_as_away`` holds goals conceded at home and
    ``goals_conceded_as_home`` those conceded away, as the original reports did;
    ``corrected_labels`` makes each column hold what its name says.  NULL goals
    count as a match but as no win, draw or loss, and are skipped in sums."""
    roles = expand_roles(
        games.select("season", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals"),
        ["home_club_id", "away_club_id"],
        "club_id",
    )
    home = F.col("home_club_id") == F.col("club_id")
    away = F.col("away_club_id") == F.col("club_id")
    hg, ag = F.col("home_club_goals"), F.col("away_club_goals")
    conceded_home_role = F.sum(F.when(home, ag).otherwise(0))
    conceded_away_role = F.sum(F.when(away, hg).otherwise(0))
    if corrected_labels:
        conceded_as_away, conceded_as_home = conceded_away_role, conceded_home_role
    else:
        conceded_as_away, conceded_as_home = conceded_home_role, conceded_away_role
    per_club = roles.groupBy("club_id", "season").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.sum(F.when(away, ag).otherwise(0)).alias("goals_scored_as_away"),
        F.sum(F.when(home, hg).otherwise(0)).alias("goals_scored_as_home"),
        F.sum(F.when(away, ag).when(home, hg).otherwise(0)).alias("total_goals_scored"),
        conceded_as_away.alias("goals_conceded_as_away"),
        conceded_as_home.alias("goals_conceded_as_home"),
        F.sum(F.when(home, ag).when(away, hg).otherwise(0)).alias("total_goals_conceded"),
        F.count_if(home & (hg > ag)).alias("matches_won_as_home"),
        F.count_if(away & (ag > hg)).alias("matches_won_as_away"),
        F.count_if(home & (hg == ag)).alias("matches_draw_as_home"),
        F.count_if(away & (hg == ag)).alias("matches_draw_as_away"),
        F.count_if(home & (ag > hg)).alias("matches_lost_as_home"),
        F.count_if(away & (hg > ag)).alias("matches_lost_as_away"),
    )
    names = clubs.select("club_id", F.col("name").alias("club_name"))
    wins = F.col("matches_won_as_home") + F.col("matches_won_as_away")
    return per_club.join(names, "club_id").select(
        "club_id",
        "club_name",
        "season",
        "total_matches",
        "goals_scored_as_away",
        "goals_scored_as_home",
        "total_goals_scored",
        "goals_conceded_as_away",
        "goals_conceded_as_home",
        "total_goals_conceded",
        "matches_won_as_home",
        "matches_won_as_away",
        "matches_draw_as_home",
        "matches_draw_as_away",
        "matches_lost_as_home",
        "matches_lost_as_away",
        half_up_ratio(wins, F.col("total_matches")).alias("win_percentage_total"),
    )


_MEASURES = ("goals", "assists", "yellow_cards", "red_cards", "minutes_played")


def _decimal_average(total: Column, count: Column) -> Column:
    # total * 1.0 / count in decimal arithmetic, rounded half up to two places.
    return F.round(total * F.lit(Decimal("1.0")) / F.nullif(count, F.lit(0)), 2)


def player_stats(
    appearances: DataFrame, clubs: DataFrame, players: DataFrame, padded: bool = False
) -> DataFrame:
    """Per player, club name and July-June season: goals, assists, cards, minutes,
    matches and goals per match, with the player's career totals on every row.

    Appearances are summed per player, club id and season before the joins, so the
    joins see one row per player-club-season instead of one per appearance.  Clubs
    sharing a name merge into one row.  ``padded`` writes two-digit season labels
    (``08/09``) that sort in time order."""
    per_club_id = (
        appearances.select(
            "player_id",
            "player_club_id",
            season_label(F.col("date"), padded=padded).alias("temporada"),
            *_MEASURES,
        )
        .groupBy("player_id", "player_club_id", "temporada")
        .agg(*[F.sum(m).alias(m) for m in _MEASURES], F.count(F.lit(1)).alias("matches"))
    )
    club_names = clubs.select(F.col("club_id").alias("player_club_id"), F.col("name").alias("club"))
    player_names = players.select(
        "player_id", full_name(F.col("first_name"), F.col("last_name")).alias("player_name")
    )
    rows = (
        per_club_id.join(club_names, "player_club_id")
        .join(player_names, "player_id")
        .groupBy("player_id", "club", "temporada", "player_name")
        .agg(
            *[F.sum(m).alias(f"{m}_per_club") for m in _MEASURES],
            F.sum("matches").alias("matches_played"),
        )
    )
    career = Window.partitionBy("player_id")
    totals = {
        "goals": "total_goals",
        "assists": "total_assists",
        "yellow_cards": "total_yellow_cards",
        "red_cards": "total_red_cards",
        "minutes_played": "total_minutes_played",
    }
    return rows.select(
        "player_id",
        "club",
        "temporada",
        "player_name",
        *[f"{m}_per_club" for m in _MEASURES],
        "matches_played",
        _decimal_average(F.col("goals_per_club"), F.col("matches_played")).alias("avg_goals_per_match"),
        *[F.sum(f"{m}_per_club").over(career).alias(t) for m, t in totals.items()],
    )


def clubs_transfers(
    clubs: DataFrame, players: DataFrame, competitions: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Per club: paid transfer income and spending (by exact club name), the net
    balance, and how many current players do or do not hold the citizenship of the
    club's league country.

    Clubs need a paid transfer, a known league and at least one current player.
    Fees are summed per name and players counted per club and citizenship before
    any join."""
    paid = expand_roles(
        transfers.filter(F.col("transfer_fee") > 0).select("from_club_name", "to_club_name", "transfer_fee"),
        ["from_club_name", "to_club_name"],
        "name",
    )
    fee = F.col("transfer_fee")
    by_name = paid.groupBy("name").agg(
        F.sum(F.when(F.col("from_club_name") == F.col("name"), fee).otherwise(0)).alias("total_sales"),
        F.sum(F.when(F.col("to_club_name") == F.col("name"), fee).otherwise(0)).alias("total_acquisitions"),
    )
    leagues = competitions.select(F.col("competition_id").alias("domestic_competition_id"), "country_name")
    club_side = (
        clubs.select("club_id", "name", "domestic_competition_id")
        .join(by_name, "name")
        .join(leagues, "domestic_competition_id")
    )
    squads = players.groupBy(F.col("current_club_id").alias("club_id"), "country_of_citizenship").agg(
        F.count(F.lit(1)).alias("players")
    )
    citizenship = F.col("country_of_citizenship")
    country = F.col("country_name")
    return (
        club_side.join(squads, "club_id")
        .groupBy("club_id", "name", "country_name", "total_sales", "total_acquisitions")
        .agg(
            F.sum(F.when(citizenship == country, F.col("players")).otherwise(0)).alias("national_players_count"),
            F.sum(F.when(citizenship != country, F.col("players")).otherwise(0)).alias("foreign_players_count"),
        )
        .select(
            "club_id",
            F.col("name").alias("club_name"),
            "national_players_count",
            "foreign_players_count",
            "total_sales",
            "total_acquisitions",
            (F.col("total_sales") - F.col("total_acquisitions")).alias("net_transfers"),
        )
    )


def transfers_summary(players: DataFrame, transfers: DataFrame, ordered: bool = True) -> DataFrame:
    """Each known player's transfers with names, clubs and fees, plus the player's
    highest fee on every row (-1 when every fee is unknown), ordered by player
    ascending and latest transfer first.

    The highest fee is a partial aggregate joined back by player id, and a player with
    very many transfers is split over several tasks.  ``ordered=False`` skips
    the global sort, for stores that promise no order."""
    moves = transfers.select(
        "player_id",
        "transfer_date",
        F.col("from_club_name").alias("from_club"),
        F.col("to_club_name").alias("to_club"),
        "transfer_fee",
    )
    highest = moves.groupBy("player_id").agg(F.max("transfer_fee").alias("max_transfer_fee"))
    names = players.select("player_id", full_name(F.col("first_name"), F.col("last_name")).alias("player_name"))
    history = split_join(moves, names.join(highest, "player_id"), "player_id").select(
        "player_id", "player_name", "transfer_date", "from_club", "to_club", "transfer_fee", "max_transfer_fee"
    )
    return history.orderBy(*transfer_history_order()) if ordered else history


def transfer_history_order() -> list[Column]:
    """Player ascending, then latest transfer first."""
    return [F.col("player_id").asc(), F.col("transfer_date").desc()]
