"""Referential integrity across stage tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# References between stage tables, as (child table, child column, parent table, parent column).
REFERENCES = (
    ("games", "home_club_id", "clubs", "club_id"),
    ("games", "away_club_id", "clubs", "club_id"),
    ("appearances", "player_club_id", "clubs", "club_id"),
    ("appearances", "player_id", "players", "player_id"),
    ("appearances", "game_id", "games", "game_id"),
    ("players", "current_club_id", "clubs", "club_id"),
    ("transfers", "player_id", "players", "player_id"),
    ("clubs", "domestic_competition_id", "competitions", "competition_id"),
    ("game_lineups", "game_id", "games", "game_id"),
    ("game_events", "game_id", "games", "game_id"),
)


def orphan_references(stage: dict[str, DataFrame]) -> DataFrame:
    """Per reference between stage tables: child rows with a set value (not NULL, not
    the -1 sentinel), how many point to a key the parent lacks, and how many
    distinct such values there are.

    Each child table is scanned once: its reference columns are exploded into
    (relation, value) rows and counted per value, and all relations are checked in
    a single join against the parents' keys tagged with the same relation names."""
    counted = []
    parents = []
    for child in dict.fromkeys(c for c, _, _, _ in REFERENCES):
        refs = [(f"{c}.{col}>{p}.{key}", col) for c, col, p, key in REFERENCES if c == child]
        pairs = F.explode(
            F.array(*[F.struct(F.lit(name).alias("relation"), F.col(col).cast("string").alias("v")) for name, col in refs])
        )
        counted.append(
            stage[child]
            .select(pairs.alias("r"))
            .select("r.*")
            .filter(F.col("v").isNotNull() & (F.col("v") != "-1"))
            .groupBy("relation", "v")
            .agg(F.count(F.lit(1)).alias("n"))
        )
    for child, col, parent, key in REFERENCES:
        relation = f"{child}.{col}>{parent}.{key}"
        parents.append(stage[parent].select(F.lit(relation).alias("relation"), F.col(key).cast("string").alias("v")))
    values = reduce(DataFrame.unionByName, counted)
    keys = reduce(DataFrame.unionByName, parents).distinct().withColumn("found", F.lit(True))
    missing = F.col("found").isNull()
    checked = values.join(keys, ["relation", "v"], "left").groupBy("relation").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(missing, F.col("n"))).alias("orphans"),
        F.count_if(missing).alias("orphan_keys"),
    )
    every = stage[REFERENCES[0][0]].sparkSession.createDataFrame(
        [(f"{c}.{col}>{p}.{key}",) for c, col, p, key in REFERENCES], "relation string"
    )
    return every.join(checked, "relation", "left").select(
        "relation",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans"),
        F.coalesce(F.col("orphan_keys"), F.lit(0)).cast("bigint").alias("orphan_keys"),
    )
