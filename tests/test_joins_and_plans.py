"""Role expansion equals the OR join; mart plans stay equi-joins over pruned scans."""

import re
from collections import Counter

from pyspark.sql import functions as F

from touchline.operators.joins import either_join, expand_roles, split_join
from touchline.plans import marts


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_role_expansion_equals_the_or_join(spark):
    clubs = spark.createDataFrame(
        [(1, "Alba"), (2, "Brio"), (3, "Alba"), (4, None)], "club_id bigint, name string"
    )
    # Made-up rows: a self-match, NULL roles, a role missing from the club table.
    games = spark.createDataFrame(
        [(10, 1, 2), (11, 2, 2), (12, None, 1), (13, 3, None), (14, 99, 98), (15, 1, 3)],
        "game_id bigint, home bigint, away bigint",
    )
    ours = Counter(tuple(r) for r in either_join(clubs, "club_id", games, ["home", "away"]).select("club_id", "game_id").collect())
    theirs = spark.sql(
        "SELECT c.club_id, g.game_id FROM {c} c JOIN {g} g ON g.home = c.club_id OR g.away = c.club_id", c=clubs, g=games
    )
    assert ours == Counter(tuple(r) for r in theirs.collect())
    names = spark.createDataFrame([("Alba", "Brio"), ("Alba", "Alba"), (None, "Alba")], "seller string, buyer string")
    by_name = either_join(clubs, "name", names, ["seller", "buyer"]).select("club_id", "seller", "buyer")
    sql = spark.sql(
        "SELECT c.club_id, t.seller, t.buyer FROM {c} c JOIN {t} t ON t.seller = c.name OR t.buyer = c.name", c=clubs, t=names
    )
    assert Counter(tuple(r) for r in by_name.collect()) == Counter(tuple(r) for r in sql.collect())
    assert expand_roles(games, ["home", "away"], "k").filter("game_id = 11").count() == 1


def test_marts_plan_equi_joins_over_pruned_scans(spark, tmp_path):
    spark.createDataFrame(
        [(1, "Alba", "L1", "url", 5.0)], "club_id bigint, name string, domestic_competition_id string, url string, x double"
    ).write.parquet(str(tmp_path / "clubs"))
    spark.createDataFrame(
        [(7, 2020, 1, 2, 1, 0, "ref", "u")],
        "game_id bigint, season bigint, home_club_id bigint, away_club_id bigint, home_club_goals bigint, "
        "away_club_goals bigint, referee string, url string",
    ).write.parquet(str(tmp_path / "games"))
    clubs = spark.read.parquet(str(tmp_path / "clubs"))
    games = spark.read.parquet(str(tmp_path / "games"))
    plan = plan_text(marts.clubs_stats(clubs, games))
    for forbidden in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("url" not in s and "referee" not in s for s in schemas)
    filtered = plan_text(games.filter(F.col("season") == 2020).select("game_id"))
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2020)]" in filtered
    assert "ReadSchema: struct<game_id:bigint,season:bigint>" in filtered


def test_a_key_with_half_of_all_rows_is_split_over_tasks(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id % 400) as k", "id as v")
    table = spark.range(400).selectExpr("id as k", "id * 2 as w")
    settings = {
        "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "40",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = split_join(rows, table, "k", most=200)
        sizes = sorted(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect())
        assert sizes[-1] < 5 * sizes[len(sizes) // 2]
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, rows.join(table, "k").collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
