"""Match results: standings, form, records and per-competition summaries.

A scored game has both goals and two different clubs.  Per-club reports read a
"sides" view with one row per club and scored game, built by exploding two
structs per game in a single scan (no union, no self-join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import ratio, season_start
from touchline.operators.ranking import top_n, with_run_lengths
from touchline.operators.rolling import previous_rows



def hg() -> Column:
    return F.col("home_club_goals")


def ag() -> Column:
    return F.col("away_club_goals")


def scored_games(games: DataFrame) -> DataFrame:
    """Games with both goals known and two different clubs."""
    return games.filter(hg().isNotNull() & ag().isNotNull() & (F.col("home_club_id") != F.col("away_club_id")))


def sides(games: DataFrame, *keep: str) -> DataFrame:
    """One row per game and side: club_id, opponent_id, goals_for, goals_against,
    is_home and the requested game columns."""

    def side(club: str, opponent: str, scored: Column, conceded: Column, home: bool) -> Column:
        return F.struct(
            F.col(club).alias("club_id"),
            F.col(opponent).alias("opponent_id"),
            scored.alias("goals_for"),
            conceded.alias("goals_against"),
            F.lit(home).alias("is_home"),
        )

    both = F.array(
        side("home_club_id", "away_club_id", hg(), ag(), True),
        side("away_club_id", "home_club_id", ag(), hg(), False),
    )
    return games.select(*keep, F.explode(both).alias("side")).select(*keep, "side.*")


def _points(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0).cast("bigint")


def domestic_league_games(games: DataFrame, competitions: DataFrame) -> DataFrame:
    leagues = competitions.filter(F.col("type") == "domestic_league").select("competition_id")
    return scored_games(games).join(leagues, "competition_id", "left_semi")


def league_table(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Final standings per domestic league season: played, won, drawn, lost, goals,
    points (3 a win, 1 a draw) and position (points, goal difference, goals for,
    then club id)."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = (
        sides(domestic_league_games(games, competitions), "competition_id", "season")
        .groupBy("competition_id", "season", "club_id")
        .agg(
            F.count_if(gf > ga).alias("won"),
            F.count_if(gf == ga).alias("drawn"),
            F.count_if(gf < ga).alias("lost"),
            F.sum(gf).alias("goals_for"),
            F.sum(ga).alias("goals_against"),
        )
        .withColumns(
            {
                "played": F.col("won") + F.col("drawn") + F.col("lost"),
                "goal_difference": F.col("goals_for") - F.col("goals_against"),
                "points": F.col("won") * 3 + F.col("drawn"),
            }
        )
    )
    order = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("club_id")
    )
    return table.select(
        "competition_id",
        "season",
        "club_id",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        F.row_number().over(order).alias("position"),
    )


def points_progression(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Each club's points after every domestic league match of a season, in date order."""
    rows = sides(domestic_league_games(games, competitions), "competition_id", "season", "game_id", "date")
    ordered = Window.partitionBy("competition_id", "season", "club_id").orderBy("date", "game_id")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = _points(F.col("goals_for"), F.col("goals_against"))
    return rows.select(
        "competition_id",
        "season",
        "club_id",
        "game_id",
        "date",
        points.alias("points"),
        F.row_number().over(ordered).alias("match_number"),
        F.sum(points).over(running).alias("cumulative_points"),
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Lifetime record of every pair of clubs that met, with the lower id first."""
    low = F.least("home_club_id", "away_club_id")
    home_is_low = F.col("home_club_id") == low
    low_goals = F.when(home_is_low, hg()).otherwise(ag())
    high_goals = F.when(home_is_low, ag()).otherwise(hg())
    pairs = scored_games(games).select(
        low.alias("club_low"),
        F.greatest("home_club_id", "away_club_id").alias("club_high"),
        low_goals.alias("low_side"),
        high_goals.alias("high_side"),
    )
    low_side, high_side = F.col("low_side"), F.col("high_side")
    return pairs.groupBy("club_low", "club_high").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(low_side > high_side).alias("low_wins"),
        F.count_if(high_side > low_side).alias("high_wins"),
        F.count_if(low_side == high_side).alias("draws"),
        F.sum(low_side).alias("low_goals"),
        F.sum(high_side).alias("high_goals"),
    )


def home_advantage(games: DataFrame) -> DataFrame:
    """Per competition and season: home wins, draws, away wins and home shares."""
    return (
        scored_games(games)
        .groupBy("competition_id", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(hg() > ag()).alias("home_wins"),
            F.count_if(hg() == ag()).alias("draws"),
            F.count_if(hg() < ag()).alias("away_wins"),
            F.sum(hg()).alias("home_goals"),
            F.sum(hg() + ag()).alias("goals"),
        )
        .select(
            "competition_id",
            "season",
            "matches",
            "home_wins",
            "draws",
            "away_wins",
            ratio(F.col("home_wins"), F.col("matches")).alias("home_win_share"),
            ratio(F.col("home_goals"), F.col("goals")).alias("home_goal_share"),
        )
    )


def competition_season_summary(games: DataFrame) -> DataFrame:
    """Per competition and season: games, scored games, goals per scored game, known
    attendance and distinct clubs.

    Clubs are counted distinct in the same aggregation: each game is exploded to
    its two clubs and the per-game measures are taken from the first copy only."""
    clubs = F.posexplode(F.array("home_club_id", "away_club_id")).alias("slot", "club")
    first = F.col("slot") == 0
    scored = first & hg().isNotNull() & ag().isNotNull()
    attended = first & (F.col("attendance") >= 0)
    return (
        games.select("competition_id", "season", "home_club_goals", "away_club_goals", "attendance", clubs)
        .groupBy("competition_id", "season")
        .agg(
            F.count_if(first).alias("games"),
            F.count_if(scored).alias("scored_games"),
            F.sum(F.when(scored, hg() + ag())).alias("total_goals"),
            F.count_if(attended).alias("attended_games"),
            F.avg(F.when(attended, F.col("attendance"))).alias("avg_attendance"),
            F.count_distinct("club").alias("distinct_clubs"),
        )
        .select(
            "competition_id",
            "season",
            "games",
            "scored_games",
            "total_goals",
            ratio(F.col("total_goals"), F.col("scored_games")).alias("goals_per_game"),
            "attended_games",
            F.col("avg_attendance").cast("double").alias("avg_attendance"),
            "distinct_clubs",
        )
    )


def clean_sheets(games: DataFrame) -> DataFrame:
    """Per club and season: scored matches, matches without conceding, without scoring."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return (
        sides(scored_games(games), "season")
        .groupBy("club_id", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(ga == 0).alias("clean_sheets"),
            F.count_if(gf == 0).alias("failed_to_score"),
        )
        .withColumn("clean_sheet_share", ratio(F.col("clean_sheets"), F.col("matches")))
    )


def biggest_wins(games: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest winning margins per competition over all seasons."""
    margin = F.abs(hg() - ag())
    ranked = top_n(
        scored_games(games).withColumn("margin", margin),
        ["competition_id"],
        [F.desc("margin"), F.desc(hg() + ag()), F.asc("game_id")],
        n,
    )
    return ranked.select(
        "competition_id",
        "rank",
        "game_id",
        "date",
        "home_club_id",
        "away_club_id",
        "home_club_goals",
        "away_club_goals",
        "margin",
    )


def winning_streaks(games: DataFrame) -> DataFrame:
    """Per club and season: the longest run of wins and of unbeaten scored matches."""
    rows = sides(scored_games(games), "season", "game_id", "date")
    group, order = ["club_id", "season"], [F.col("date"), F.col("game_id")]
    gf, ga = F.col("goals_for"), F.col("goals_against")
    runs = with_run_lengths(
        rows.select("club_id", "season", "game_id", "date", "goals_for", "goals_against"),
        {"win_run": gf > ga, "unbeaten_run": gf >= ga},
        group,
        order,
    )
    return runs.groupBy("club_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max("win_run").cast("bigint").alias("longest_win_streak"),
        F.max("unbeaten_run").cast("bigint").alias("longest_unbeaten_streak"),
    )


def manager_records(games: DataFrame) -> DataFrame:
    """Career record of every named manager: matches, wins, draws, losses, clubs."""

    def credit(manager: str, club: str, scored: Column, conceded: Column) -> Column:
        return F.struct(
            F.col(manager).alias("manager_name"),
            F.col(club).alias("club_id"),
            scored.alias("gf"),
            conceded.alias("ga"),
        )

    credits = games.select(
        F.explode(
            F.array(
                credit("home_club_manager_name", "home_club_id", hg(), ag()),
                credit("away_club_manager_name", "away_club_id", ag(), hg()),
            )
        ).alias("c")
    ).select("c.*")
    gf, ga = F.col("gf"), F.col("ga")
    return (
        credits.filter(F.col("manager_name").isNotNull() & (F.col("manager_name") != "Unknown"))
        .groupBy("manager_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(gf > ga).alias("wins"),
            F.count_if(gf == ga).alias("draws"),
            F.count_if(gf < ga).alias("losses"),
            F.count_distinct("club_id").alias("clubs"),
        )
    )


def referee_summary(games: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per named referee: games, goals per scored game, and cards from appearances.

    Cards are summed per game before joining the referee's games, so the join sees
    one row per game."""
    officiated = games.filter(F.col("referee").isNotNull() & (F.col("referee") != "Unknown")).select(
        "game_id", "referee", "home_club_goals", "away_club_goals"
    )
    cards = appearances.groupBy("game_id").agg(
        F.sum("yellow_cards").alias("yellow"), F.sum("red_cards").alias("red")
    )
    scored = hg().isNotNull() & ag().isNotNull()
    summary = (
        officiated.join(cards, "game_id", "left")
        .groupBy("referee")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(scored).alias("scored"),
            F.sum(F.when(scored, hg() + ag())).alias("total_goals"),
            F.coalesce(F.sum("yellow"), F.lit(0)).alias("yellow_cards"),
            F.coalesce(F.sum("red"), F.lit(0)).alias("red_cards"),
        )
    )
    return summary.select(
        "referee",
        "games",
        "total_goals",
        ratio(F.col("total_goals"), F.col("scored")).alias("goals_per_game"),
        F.col("yellow_cards").cast("bigint").alias("yellow_cards"),
        F.col("red_cards").cast("bigint").alias("red_cards"),
        ratio(F.col("yellow_cards") + F.col("red_cards"), F.col("games")).alias("cards_per_game"),
    )


def attendance_by_stadium(games: DataFrame) -> DataFrame:
    """Per named stadium: games with a known crowd, total, highest and average crowd."""
    known = games.filter(
        F.col("stadium").isNotNull() & (F.col("stadium") != "Unknown") & (F.col("attendance") >= 0)
    )
    return (
        known.groupBy("stadium")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("attendance").alias("total_attendance"),
            F.max("attendance").alias("max_attendance"),
        )
        .withColumn("avg_attendance", ratio(F.col("total_attendance"), F.col("games")))
    )


def suspicious_games(games: DataFrame) -> DataFrame:
    """Games that look wrong: a club playing itself, a missing score, or a season
    that disagrees with the date's July-June season."""
    flags = games.select(
        "game_id",
        "date",
        "season",
        (F.col("home_club_id") == F.col("away_club_id")).alias("self_match"),
        (hg().isNull() | ag().isNull()).alias("missing_score"),
        (F.col("season").isNull() | (F.col("season") != season_start(F.col("date")))).alias("season_mismatch"),
    )
    flags = flags.withColumn("self_match", F.coalesce("self_match", F.lit(False))).withColumn(
        "season_mismatch", F.coalesce("season_mismatch", F.lit(True))
    )
    return flags.filter(F.col("self_match") | F.col("missing_score") | F.col("season_mismatch"))


def club_form_table(games: DataFrame, span: int = 5) -> DataFrame:
    """For every scored game and each of its clubs: the points earned, and the points,
    goals scored and goals conceded over the club's previous ``span`` scored games
    (all competitions, by date then game id), with how many there were."""
    rows = sides(scored_games(games), "game_id", "date").withColumn(
        "points", _points(F.col("goals_for"), F.col("goals_against"))
    )
    form = previous_rows(
        rows,
        ["club_id"],
        "date",
        ["game_id"],
        {"form_points": "points", "form_goals_for": "goals_for", "form_goals_against": "goals_against"},
        span,
        count_name="form_games",
    )
    return form.select(
        "club_id", "game_id", "date", "points", "form_games", "form_points", "form_goals_for", "form_goals_against"
    )
