"""What players did on the pitch and away from it: similar records, absences, goals while playing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import full_name, season_start
from touchline.operators.asof import as_of_by_day
from touchline.operators.joins import expand_roles
from touchline.operators.neighbours import nearest
from touchline.plans.players import STARTING
from touchline.plans.valuations import _daily_marks

MEASURES = ["goals", "assists", "cards", "minutes"]


def playing_records(appearances: DataFrame) -> DataFrame:
    """Per player with minutes: goals, assists and cards per 90 minutes and minutes per appearance, each
    standardised over all players."""
    totals = appearances.groupBy("player_id").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("goals", "assists", "yellow_cards", "red_cards", "minutes_played")],
        F.count(F.lit(1)).alias("games"),
    ).filter("minutes_played > 0")
    per_90 = {"goals": F.col("goals"), "assists": F.col("assists"), "cards": F.col("yellow_cards") + F.col("red_cards")}
    rates = totals.select(
        "player_id",
        *[(90.0 * c / F.col("minutes_played")).alias(name) for name, c in per_90.items()],
        (F.col("minutes_played") / F.col("games")).alias("minutes"),
    )
    spread = rates.agg(*[f(m).alias(f"{n}_{m}") for m in MEASURES for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    return rates.select(
        "player_id",
        *[((F.col(m) - spread[f"mean_{m}"]) / spread[f"sd_{m}"] if spread[f"sd_{m}"] else F.lit(0.0)).alias(m) for m in MEASURES],
    )


def similar_players(appearances: DataFrame, count: int = 5) -> DataFrame:
    """For every player with minutes, the ``count`` players with the closest playing record."""
    found = nearest(playing_records(appearances), "player_id", MEASURES, count)
    return found.select("player_id", "rank", F.col("other").alias("similar_player_id"), "distance")


def club_calendar(games: DataFrame) -> DataFrame:
    """Every game of every club with its ``place`` in the club's order of games: by date, then id.

    Places are counted by day first, so no window holds more than a club's days or a day's games."""
    roles = ["home_club_id", "away_club_id"]
    played = expand_roles(games.select("game_id", "date", *roles), roles, "club_id").select("club_id", "game_id", "date")
    days = played.groupBy("club_id", "date").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("club_id").orderBy("date")) - F.col("n")
    in_day = F.row_number().over(Window.partitionBy("club_id", "date").orderBy("game_id"))
    return (
        played.withColumn("in_day", in_day).join(days.select("club_id", "date", earlier.alias("before")), ["club_id", "date"])
        .select("club_id", "game_id", "date", (F.col("before") + F.col("in_day")).alias("place"))
    )


def longest_absences(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Per player and club: games played, games missed between the first and the last of them, and the longest run of
    missed games with its dates (the earliest of equally long ones).

    The gap between two games played follows from their places in the club's calendar; missed games are never
    listed."""
    calendar = club_calendar(games)
    pairs = appearances.select("player_id", F.col("player_club_id").alias("club_id"), "game_id").distinct()
    played = pairs.join(calendar, ["club_id", "game_id"]).select("player_id", "club_id", "place")
    before = F.lag("place").over(Window.partitionBy("player_id", "club_id").orderBy("place"))
    gaps = played.withColumn("before", before).withColumn("missed", F.coalesce(F.col("place") - F.col("before") - 1, F.lit(0)))
    longest = gaps.groupBy("player_id", "club_id").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.sum("missed").alias("games_missed"),
        F.max(F.struct("missed", (-F.col("place")).alias("back"))).alias("run"),
    ).select("*", F.col("run.missed").alias("longest_absence"), (-F.col("run.back")).alias("returned"))
    missed = F.col("longest_absence") > 0
    asked = longest.select(
        "player_id", "club_id", "games_played", "games_missed", "longest_absence",
        F.when(missed, F.col("returned") - F.col("longest_absence")).alias("first"),
        F.when(missed, F.col("returned") - 1).alias("last"),
    )
    for place, date in (("first", "absent_from"), ("last", "absent_until")):
        dates = calendar.select("club_id", F.col("place").alias(place), F.col("date").alias(date))
        asked = asked.join(dates, ["club_id", place], "left")
    return asked.select(
        "player_id", "club_id", "games_played", "games_missed", "longest_absence", "absent_from", "absent_until"
    )


def _on_the_pitch(lineups: DataFrame, changes: DataFrame) -> DataFrame:
    """Per game, club and player: the minute they came ``on`` (null from the start) and went ``off`` (null if not)."""
    who = ["game_id", "club_id", "player_id"]
    starters = lineups.filter(F.col("type") == STARTING).select(*who, F.lit(None).cast("long").alias("minute"), F.lit(True).alias("started"))
    came = changes.filter("player_in_id != -1").select(
        "game_id", "club_id", F.col("player_in_id").alias("player_id"), "minute", F.lit(False).alias("started")
    )
    on = starters.union(came).groupBy(*who).agg(F.max("started").alias("started"), F.min("minute").alias("minute")).select(
        *who, F.when(~F.col("started"), F.col("minute")).alias("on")
    )
    left = changes.select(*who, F.col("minute").alias("left")).distinct()
    later = F.when(F.col("on").isNull() | (F.col("left") > F.col("on")), F.col("left"))
    return on.join(left, who, "left").groupBy(*who, "on").agg(F.min(later).alias("off"))


def player_plus_minus(lineups: DataFrame, events: DataFrame) -> DataFrame:
    """Per player: games on the pitch, and the goals for and against their side while they were there.

    Goals are counted along each game once.  What fell while a player was on is the count when they left less the
    count when they came, so players and goals are never paired."""
    known = events.filter("minute is not null").join(lineups.select("game_id").distinct(), "game_id", "left_semi")
    changes = known.filter("type = 'Substitutions'").select("game_id", "club_id", "player_id", "player_in_id", "minute")
    spans = _on_the_pitch(lineups, changes)
    goals = known.filter("type = 'Goals'").groupBy("game_id", "club_id", "minute").agg(F.count(F.lit(1)).alias("goals"))
    end = F.lit(2**62)
    # Whoever started came before any goal, so only others have a count to take off.
    marks = spans.select("game_id", "club_id", "player_id", F.explode(F.array(
        F.struct(F.coalesce("off", end).alias("minute"), F.lit(1).alias("sign")),
        F.struct(F.coalesce("on", F.lit(-(2**62))).alias("minute"), F.lit(-1).alias("sign")),
    )).alias("mark")).select("game_id", "club_id", "player_id", "mark.*")
    line = goals.unionByName(marks, allowMissingColumns=True)
    # Rows of one minute count together: a goal in the minute of leaving counts, one in that of coming does not.
    own, game = (F.sum(F.coalesce("goals", F.lit(0))).over(Window.partitionBy(*by).orderBy("minute")) for by in (("game_id", "club_id"), ("game_id",)))
    counted = line.select("game_id", "player_id", "sign", own.alias("own"), game.alias("all")).filter("sign is not null")
    totals = counted.groupBy("player_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.sum(F.col("sign") * F.col("own")).alias("goals_for"),
        F.sum(F.col("sign") * (F.col("all") - F.col("own"))).alias("goals_against"),
    )
    return totals.withColumn("plus_minus", F.col("goals_for") - F.col("goals_against"))


def dashboard_appearances(
    appearances: DataFrame, players: DataFrame, clubs: DataFrame, competitions: DataFrame, games: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Every appearance with season, names, side, opponent, result and the player's market value at the time.

    Names without a match are 'Unknown'.  Without the game, or when it was between other clubs, the side is
    'unknown' and has neither opponent nor result."""
    scores = games.select("game_id", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals")
    values = as_of_by_day(
        _daily_marks(valuations), appearances.filter("date is not null").select("player_id", F.col("date").alias("day")), ["player_id"], "day", "mark"
    ).select("player_id", F.col("day").alias("date"), F.col("mark.valuation_eur").alias("market_value"))
    names = (
        (players.select("player_id", full_name(F.col("first_name"), F.col("last_name")).alias("player_name")), "player_id"),
        (clubs.select(F.col("club_id").alias("player_club_id"), F.col("name").alias("club_name")), "player_club_id"),
        (competitions.select("competition_id", F.col("name").alias("competition_name")), "competition_id"),
        (scores, "game_id"),
        (values, ["player_id", "date"]),
    )
    rows = appearances
    for table, key in names:
        rows = rows.join(table, key, "left")
    home, away = (F.col("player_club_id") == F.col(c) for c in ("home_club_id", "away_club_id"))
    margin = F.col("home_club_goals") - F.col("away_club_goals")
    margin = F.when(home, margin).when(away, -margin)
    return rows.select(
        "appearance_id", "date", season_start(F.col("date")).cast("bigint").alias("season_start"), "player_id",
        *[F.coalesce(n, F.lit("Unknown")).alias(n) for n in ("player_name", "club_name", "competition_name")],
        F.when(home, "home").when(away, "away").otherwise("unknown").alias("side"),
        F.when(home, F.col("away_club_id")).when(away, F.col("home_club_id")).alias("opponent_id"),
        F.when(margin > 0, "win").when(margin == 0, "draw").when(margin < 0, "loss").alias("result"),
        "goals", "assists", "minutes_played", F.col("market_value").cast("double").alias("market_value"),
    )
