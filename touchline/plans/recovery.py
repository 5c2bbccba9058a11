"""A way back from quarantine for appearances whose missing keys can be worked out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.quality import clean
from touchline.plans.contracts import CONTRACTS
from touchline.sources.tables import TableStore

KEYS = ("game_id", "player_id", "player_club_id", "competition_id")
STAGE, REJECTS = "appearances_stage", "appearances_stage_errors"


def repaired(rejects: DataFrame, games: DataFrame, lineups: DataFrame) -> DataFrame:
    """Fill missing keys of rejected appearances from what else names them; known values never change.

    The appearance id reads ``<game_id>_<player_id>``.  The game then gives the competition, and the lineup the
    player's club, if it names one only.  A row whose id reads otherwise, or says something else than the row,
    stays as it is."""
    named = F.regexp_extract("appearance_id", r"^([0-9]+)_([0-9]+)$", 0) != ""
    parts = [F.expr(f"try_cast(regexp_extract(appearance_id, '^([0-9]+)_([0-9]+)$', {n}) as bigint)") for n in (1, 2)]
    rows = rejects.withColumns({"said_game": parts[0], "said_player": parts[1]})
    agrees = (
        named & F.col("said_game").isNotNull() & F.col("said_player").isNotNull()
        & F.coalesce(F.col("game_id") == F.col("said_game"), F.lit(True))
        & F.coalesce(F.col("player_id") == F.col("said_player"), F.lit(True))
    )
    # What does not agree finds neither game nor lineup below.
    rows = rows.withColumns({n: F.when(agrees, F.col(n)) for n in ("said_game", "said_player")})
    leagues = games.select(F.col("game_id").alias("said_game"), F.col("competition_id").alias("of_game"))
    clubs = (
        lineups.groupBy(F.col("game_id").alias("said_game"), F.col("player_id").alias("said_player"))
        .agg(F.min("club_id").alias("of_lineup"), F.max("club_id").alias("other"))
        .filter("of_lineup = other").drop("other")
    )
    found = {"game_id": "said_game", "player_id": "said_player", "competition_id": "of_game", "player_club_id": "of_lineup"}
    return (
        rows.join(leagues, "said_game", "left").join(clubs, ["said_game", "said_player"], "left")
        .select(*[F.coalesce(c, found[c]).alias(c) if c in found else F.col(c) for c in rejects.columns])
    )


def recover_appearances(store: TableStore, schema: StructType, games: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return rejected appearances to the stage table where their keys can be repaired, and keep the others in
    quarantine.  ``schema`` is that of the raw table.

    Rejects without an id, or whose id the stage table has, are left alone.  Returns a row for each other id:
    whether it was ``recovered`` or ``left``, and its keys.  Run again, it adds nothing, as recovered ids are
    then in the stage table."""
    state = store.state()
    stage, raw = store.read("stage", STAGE, state), store.read_rejects("appearances", schema)
    unknown = raw.filter("appearance_id is not null").join(stage.select("appearance_id"), "appearance_id", "left_anti")
    # Repaired once, and then read by all that follows.
    mended = store.load(store.write(repaired(unknown.select(raw.columns), games, lineups), "recovery", "appearances"))
    back = store.write(clean(mended, CONTRACTS["appearances"]).stage.select(stage.columns), "stage", STAGE)
    added = store.load(back)
    rest = store.write(raw.join(added, "appearance_id", "left_anti").select(raw.columns), "rejects", REJECTS)
    store.commit({f"stage/{STAGE}": state.tables[f"stage/{STAGE}"].plus(back), f"rejects/{REJECTS}": rest})
    left = mended.join(added, "appearance_id", "left_anti").groupBy("appearance_id").agg(F.max(F.struct(*KEYS)).alias("keys"))
    return added.select("appearance_id", F.lit("recovered").alias("status"), *KEYS).union(
        left.select("appearance_id", F.lit("left"), "keys.*")
    )
