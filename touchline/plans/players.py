"""Player, squad, lineup and match-event reports over stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import ratio, season_start
from touchline.operators.ranking import join_null_safe, top_n
from touchline.operators.rolling import previous_rows

# Lineup roles as written in the type column.
STARTING = "starting_lineup"
BENCH = "substitutes"


def _dated(appearances: DataFrame) -> DataFrame:
    return appearances.filter(F.col("date").isNotNull()).withColumn("season_start", season_start(F.col("date")))


def top_scorers(appearances: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading scorers of each competition and July-June season: goals,
    then fewer minutes, then player id; players without goals are left out."""
    totals = (
        _dated(appearances)
        .groupBy("competition_id", "season_start", "player_id")
        .agg(
            F.sum("goals").alias("goals"),
            F.count(F.lit(1)).alias("appearances"),
            F.sum("minutes_played").alias("minutes"),
        )
        .filter(F.col("goals") > 0)
    )
    ranked = top_n(
        totals,
        ["competition_id", "season_start"],
        [F.desc("goals"), F.asc_nulls_last("minutes"), F.asc("player_id")],
        n,
    )
    return ranked.select("competition_id", "season_start", "rank", "player_id", "goals", "appearances", "minutes")


def player_season_minutes(appearances: DataFrame) -> DataFrame:
    """Per player and season over all clubs: appearances, minutes, goals, assists and
    goals per ninety minutes."""
    return (
        appearances.withColumn("season_start", season_start(F.col("date")))
        .groupBy("player_id", "season_start")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.sum("minutes_played").alias("minutes"),
            F.sum("goals").alias("goals"),
            F.sum("assists").alias("assists"),
        )
        .withColumn("goals_per_90", ratio(F.col("goals") * 90, F.col("minutes")))
    )


def player_debuts(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Each player's first appearance (earliest date, then game, then club) and their
    age in whole years that day.

    The first appearance is a minimum over a struct, a partial aggregate, so no
    player's appearances are gathered in one task."""
    first = (
        appearances.filter(F.col("date").isNotNull())
        .groupBy("player_id")
        .agg(F.min(F.struct("date", "game_id", "player_club_id", "competition_id")).alias("d"))
        .select(
            "player_id",
            F.col("d.date").alias("debut_date"),
            F.col("d.game_id").alias("game_id"),
            F.col("d.player_club_id").alias("club_id"),
            F.col("d.competition_id").alias("competition_id"),
        )
    )
    births = players.select("player_id", "date_of_birth")
    day, born = F.col("debut_date"), F.col("date_of_birth")
    before_birthday = (F.month(day) < F.month(born)) | (
        (F.month(day) == F.month(born)) & (F.dayofmonth(day) < F.dayofmonth(born))
    )
    age = (F.year(day) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("bigint")
    return first.join(births, "player_id", "left").select(
        "player_id", "debut_date", "game_id", "club_id", "competition_id", age.alias("age_years")
    )


def lineup_roles(game_lineups: DataFrame) -> DataFrame:
    """Per player: games in lineups, starts, bench places, unknown roles, captaincies."""
    role = F.col("type")
    return game_lineups.groupBy("player_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.count_if(role == STARTING).alias("starts"),
        F.count_if(role == BENCH).alias("bench"),
        F.count_if(role.isNull() | ~role.isin(STARTING, BENCH)).alias("unknown_role"),
        F.count_if(F.col("team_captain") == 1).alias("captaincies"),
    )


def captains_by_club_season(game_lineups: DataFrame, games: DataFrame) -> DataFrame:
    """Per club and season: captained games, distinct captains and the main captain
    (most captained games, then the smaller player id)."""
    captained = (
        game_lineups.filter(F.col("team_captain") == 1)
        .select("game_id", "club_id", "player_id")
        .join(games.select("game_id", "season"), "game_id")
    )
    per_player = captained.groupBy("club_id", "season", "player_id").agg(
        F.count_distinct("game_id").alias("games")
    )
    ranked = per_player.withColumn("captains", F.count(F.lit(1)).over(Window.partitionBy("club_id", "season")))
    main = top_n(ranked, ["club_id", "season"], [F.desc("games"), F.asc("player_id")], 1).select(
        "club_id",
        "season",
        "captains",
        F.col("player_id").alias("main_captain"),
        F.col("games").alias("main_captain_games"),
    )
    per_club = captained.groupBy("club_id", "season").agg(F.count_distinct("game_id").alias("captain_games"))
    return join_null_safe(per_club, main, ["club_id", "season"]).select(
        "club_id",
        "season",
        "captain_games",
        F.col("captains").cast("bigint").alias("captains"),
        "main_captain",
        "main_captain_games",
    )


def appearances_vs_lineups(game_lineups: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per game with a lineup: players named in the lineup, players with appearance
    records, and how the two sets overlap.

    Both sides are reduced to distinct (game, player) pairs and combined by a union
    and a group-by, not a join, so the work is one shuffle per stage."""
    named = game_lineups.select("game_id", "player_id", F.lit(1).alias("in_l"), F.lit(0).alias("in_a"))
    played = appearances.select("game_id", "player_id", F.lit(0).alias("in_l"), F.lit(1).alias("in_a"))
    per_player = named.unionByName(played).groupBy("game_id", "player_id").agg(
        F.max("in_l").alias("l"), F.max("in_a").alias("a")
    )
    lineup, appeared = F.col("l") == 1, F.col("a") == 1
    return (
        per_player.groupBy("game_id")
        .agg(
            F.count_if(lineup).alias("lineup_players"),
            F.count_if(appeared).alias("appearance_players"),
            F.count_if(lineup & appeared).alias("in_both"),
            F.count_if(lineup & ~appeared).alias("lineup_only"),
            F.count_if(appeared & ~lineup).alias("appearance_only"),
        )
        .filter(F.col("lineup_players") > 0)
    )


def goal_events_vs_score(games: DataFrame, game_events: DataFrame) -> DataFrame:
    """Per scored game: goal events per side next to the final score."""
    goals = (
        game_events.filter(F.col("type") == "Goals")
        .groupBy("game_id", "club_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumnRenamed("club_id", "event_club_id")
    )
    scored = games.filter(F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull()).select(
        "game_id", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals"
    )
    n = F.col("n")
    counted = (
        scored.join(goals, "game_id", "left")
        .groupBy("game_id", "home_club_goals", "away_club_goals")
        .agg(
            F.coalesce(F.sum(F.when(F.col("event_club_id") == F.col("home_club_id"), n)), F.lit(0)).alias(
                "home_goal_events"
            ),
            F.coalesce(F.sum(F.when(F.col("event_club_id") == F.col("away_club_id"), n)), F.lit(0)).alias(
                "away_goal_events"
            ),
        )
    )
    return counted.select(
        "game_id",
        "home_club_goals",
        "away_club_goals",
        F.col("home_goal_events").cast("bigint").alias("home_goal_events"),
        F.col("away_goal_events").cast("bigint").alias("away_goal_events"),
        (
            (F.col("home_goal_events") == F.col("home_club_goals"))
            & (F.col("away_goal_events") == F.col("away_club_goals"))
        ).alias("consistent"),
    )


def assist_pairs(game_events: DataFrame) -> DataFrame:
    """How many goals each provider set up for each scorer, and in how many games."""
    return (
        game_events.filter((F.col("type") == "Goals") & (F.col("player_assist_id") != -1))
        .groupBy(F.col("player_assist_id").alias("assister_id"), F.col("player_id").alias("scorer_id"))
        .agg(F.count(F.lit(1)).alias("goals"), F.count_distinct("game_id").alias("games"))
    )


def discipline_by_club_season(appearances: DataFrame) -> DataFrame:
    """Per club and season: appearances, yellow and red cards, cards per appearance."""
    totals = (
        appearances.withColumn("season_start", season_start(F.col("date")))
        .groupBy(F.col("player_club_id").alias("club_id"), "season_start")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.coalesce(F.sum("yellow_cards"), F.lit(0)).cast("bigint").alias("yellow_cards"),
            F.coalesce(F.sum("red_cards"), F.lit(0)).cast("bigint").alias("red_cards"),
        )
    )
    return totals.withColumn(
        "cards_per_appearance", ratio(F.col("yellow_cards") + F.col("red_cards"), F.col("appearances"))
    )


def event_minute_bands(game_events: DataFrame, band_minutes: int = 15, bands: int = 6) -> DataFrame:
    """Match events per type and fifteen-minute band; stoppage time falls in the last
    band and minutes below 1 in the first."""
    band = F.least(F.greatest(F.ceil(F.col("minute") / band_minutes), F.lit(1)), F.lit(bands)).cast("int")
    return (
        game_events.filter(F.col("minute").isNotNull())
        .groupBy("type", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("game_id").alias("games"))
    )


def rolling_player_form(appearances: DataFrame, span: int = 5) -> DataFrame:
    """For every dated appearance, goals and minutes over the player's previous
    ``span`` appearances (by date, game, appearance id).

    Exact, and no window runs over a player's whole career (see
    :func:`touchline.operators.rolling.previous_rows`)."""
    dated = appearances.filter(F.col("date").isNotNull()).select(
        "appearance_id", "player_id", "date", "game_id", "goals", "minutes_played"
    )
    form = previous_rows(
        dated,
        ["player_id"],
        "date",
        ["game_id", "appearance_id"],
        {"form_goals": "goals", "form_minutes": "minutes_played"},
        span,
        count_name="prior_appearances",
    )
    return form.select("appearance_id", "player_id", "date", "prior_appearances", "form_goals", "form_minutes")


def squad_usage_by_club_season(appearances: DataFrame) -> DataFrame:
    """Per club and season: distinct players used, appearances, minutes, minutes per player."""
    return (
        _dated(appearances)
        .groupBy(F.col("player_club_id").alias("club_id"), "season_start")
        .agg(
            F.count_distinct("player_id").alias("players_used"),
            F.count(F.lit(1)).alias("appearances"),
            F.sum("minutes_played").alias("minutes"),
        )
        .withColumn("minutes_per_player", ratio(F.col("minutes"), F.col("players_used")))
    )


def contract_expiry_by_club(players: DataFrame) -> DataFrame:
    """Per current club and year: contracts running out and the market value at stake;
    the open-ended default expiry (31 December 2099) is left out."""
    known = players.filter(F.to_date("contract_expiration_date") != F.lit("2099-12-31").cast("date"))
    return known.groupBy(
        F.col("current_club_id").alias("club_id"), F.year("contract_expiration_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("players"), F.sum("market_value_in_eur").cast("bigint").alias("market_value"))


def _squads(players: DataFrame) -> DataFrame:
    """Current players counted per club and citizenship (a partial aggregate)."""
    return players.groupBy(F.col("current_club_id").alias("club_id"), "country_of_citizenship").agg(
        F.count(F.lit(1)).alias("players")
    )


def nationality_mix_by_league(players: DataFrame, clubs: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per domestic league: current players of its clubs holding, or not holding, the
    league country's citizenship, and the foreign share."""
    leagues = competitions.filter(F.col("type") == "domestic_league").select("competition_id", "country_name")
    league_clubs = clubs.select("club_id", F.col("domestic_competition_id").alias("competition_id")).join(
        leagues, "competition_id"
    )
    same = F.col("country_of_citizenship") == F.col("country_name")
    mix = (
        league_clubs.join(_squads(players), "club_id")
        .groupBy("competition_id", "country_name")
        .agg(
            F.sum(F.when(same, F.col("players")).otherwise(0)).alias("national"),
            F.sum(F.when(~same, F.col("players")).otherwise(0)).alias("foreign"),
        )
    )
    return mix.withColumn("foreign_share", ratio(F.col("foreign"), F.col("national") + F.col("foreign")))


def squad_market_value(clubs: DataFrame, players: DataFrame) -> DataFrame:
    """Per club, including clubs without players: squad size and total, highest and
    average market value of its current players."""
    values = players.groupBy(F.col("current_club_id").alias("club_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("market_value_in_eur").alias("total"),
        F.max("market_value_in_eur").alias("max_value"),
    )
    return clubs.select("club_id", F.col("name").alias("club_name")).join(values, "club_id", "left").select(
        "club_id",
        "club_name",
        F.coalesce(F.col("n"), F.lit(0)).alias("players"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total_value"),
        F.col("max_value").cast("bigint").alias("max_value"),
        ratio(F.col("total"), F.col("n")).alias("avg_value"),
    )


def approx_distinct_players(appearances: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Per competition and season: an estimate of distinct players used, from a
    HyperLogLog++ sketch of bounded size, and the exact number of appearances."""
    return (
        _dated(appearances)
        .groupBy("competition_id", "season_start")
        .agg(
            F.approx_count_distinct("player_id", rsd=relative_error).alias("approx_players"),
            F.count(F.lit(1)).alias("appearances"),
        )
    )


def player_club_spells(appearances: DataFrame) -> DataFrame:
    """Per player and club: first and last dated appearance, appearances, minutes and
    goals, a player's spell at each club from appearance records."""
    return (
        appearances.groupBy("player_id", F.col("player_club_id").alias("club_id"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("appearances"),
            F.sum("minutes_played").alias("minutes"),
            F.sum("goals").alias("goals"),
        )
    )


def approx_teammate_counts(appearances: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per player: an estimate of the distinct team-mates they appeared alongside for
    the same club in the same game, and the exact number of such shared games.

    Each game-and-club group gets a HyperLogLog sketch of its players; a player's
    sketches are merged and the estimate, less the player, is reported.  The work
    is linear in appearance rows: no pairs of players are formed."""
    members = appearances.select("player_id", "game_id", "player_club_id").distinct()
    groups = members.groupBy("game_id", "player_club_id").agg(
        F.hll_sketch_agg("player_id", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("size")
    )
    merged = (
        members.join(groups, ["game_id", "player_club_id"])
        .groupBy("player_id")
        .agg(
            F.hll_union_agg("sketch", True).alias("sketch"),
            F.count_if(F.col("size") > 1).alias("shared_games"),
        )
    )
    return merged.select(
        "player_id",
        F.greatest(F.hll_sketch_estimate("sketch") - 1, F.lit(0)).cast("bigint").alias("approx_teammates"),
        "shared_games",
    )
