"""Deliveries applied to existing tables, histories of replaced lists, and rejects that return."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.jobs import stage
from touchline.plans.contracts import CONTRACTS, ENTITIES
from touchline.plans.deliveries import apply_delivery, row_counts
from touchline.plans.flow import MART_INPUTS, MARTS
from touchline.plans.recovery import recover_appearances
from touchline.plans.stage import run_stage
from touchline.plans.versions import apply_listing, listed_values, versions
from touchline.sources.tables import TableStore


def bag(df):
    return Counter(map(tuple, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("every", [3, 7])
def test_deliveries_leave_what_one_run_over_all_rows_leaves(spark, sf0001, tmp_path, every):
    """Every table is split at random, so clubs and players of old rows arrive late as well."""
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = {e: spark.read.parquet(os.path.join(sf0001, f"{e}.parquet")) for e in ENTITIES}
    late = {e: F.abs(F.hash(*df.columns)) % every == 0 for e, df in raw.items()}
    first = apply_delivery(store, {e: df.filter(~late[e]) for e, df in raw.items()}, "first")
    begun = store.read("analytics", "clubs_stats")
    second = apply_delivery(store, {e: df.filter(late[e]) for e, df in raw.items()}, "second")
    assert apply_delivery(store, raw, "second") == second
    for entity in ENTITIES:
        contract, table = CONTRACTS[entity], store.read("stage", f"{entity}_stage")
        valid = raw[entity].dropna(subset=list(contract.required))
        if contract.key:
            assert bag(table.select(*contract.key)) == bag(valid.select(*contract.key).distinct())
        else:
            assert table.count() == valid.filter("not isnan(market_value_in_eur)").count() if entity == "player_valuations" else valid.count()
    for name, build in MARTS.items():
        expected = build(*[store.read("stage", f"{e}_stage") for e in MART_INPUTS[name]])
        assert bag(store.read("analytics", name)) == bag(expected), name
    assert begun.count() == row_counts(first)[("analytics", "clubs_stats")]


def test_versions_open_close_and_return(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    lists = [{1: 5.0, 2: 7.0}, {1: 5.0, 2: 8.0, 3: 1.0}, {2: 8.0}, {1: 5.0, 2: 8.0}]
    days = [dt.date(2021 + n, 7, 1) for n in range(len(lists))]
    for day, listed in zip(days, lists, strict=True):
        df = spark.createDataFrame(list(listed.items()), "player_id long, market_value double")
        for _ in range(2):
            apply_listing(store, df, "player_id", "market_value", day)
    a, b, c, d = days
    expected = {(1, 5.0, a, c), (1, 5.0, d, None), (2, 7.0, a, b), (2, 8.0, b, None), (3, 1.0, b, c)}
    found = versions(store).select("player_id", "market_value", "valid_from", "valid_to").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_listed_values_take_the_latest_day_of_the_last_two_years(spark):
    rows = [(1, dt.date(2019, 6, 30), 9.0), (2, dt.date(2019, 7, 1), 3.0), (2, dt.date(2019, 7, 1), 4.0), (2, dt.date(2021, 7, 2), 8.0)]
    valuations = spark.createDataFrame(rows, "player_id long, date date, market_value_in_eur double")
    assert [tuple(r) for r in listed_values(valuations, dt.date(2021, 7, 1)).collect()] == [(2, 4.0)]


def test_rejected_appearances_return(spark, tmp_path):
    """Made-up appearances: complete, repairable, contradictory, unreadable and known already."""
    names = "appearance_id string, game_id long, player_id long, player_club_id long, competition_id string, goals long"
    raw = spark.createDataFrame(
        [
            ("1_10", 1, 10, 5, "L", 0), ("1_11", None, None, None, None, 3), ("1_12", 1, 12, None, "L", 1), ("2_10", 1, None, 5, "L", 1),
            ("x_10", None, 10, 5, "L", 1), ("1_10", None, 10, 5, "L", 9), (None, 1, 10, 5, "L", 1), ("3_10", None, 10, 5, None, 1),
        ],
        names,
    )
    raw = raw.withColumns({"player_name": F.lit("n"), "player_current_club_id": F.lit(5)})
    games = spark.createDataFrame([(1, "L"), (2, "M")], "game_id long, competition_id string")
    lineups = spark.createDataFrame([(1, 11, 6), (1, 11, 6), (1, 12, 5), (1, 12, 6)], "game_id long, player_id long, club_id long")
    store = TableStore(spark, str(tmp_path / "wh"))
    run_stage(store, raw, CONTRACTS["appearances"])
    found = sorted(map(tuple, recover_appearances(store, raw.schema, games, lineups).collect()), key=str)
    assert found == [
        ("1_11", "recovered", 1, 11, 6, "L"), ("1_12", "left", 1, 12, None, "L"), ("2_10", "left", 1, None, 5, "L"),
        ("3_10", "left", 3, 10, 5, None), ("x_10", "left", None, 10, 5, "L"),
    ]
    assert store.read("stage", "appearances_stage").count() == 2
    assert store.read_rejects("appearances", raw.schema).count() == 6
    again = recover_appearances(store, raw.schema, games, lineups)
    assert again.filter("status = 'recovered'").isEmpty() and store.read("stage", "appearances_stage").count() == 2


def test_recovery_over_the_given_tables(spark, sf0001):
    found = stage.recover_rejected_appearances(spark, sf0001)
    assert found.groupBy("appearance_id").count().filter("count > 1").isEmpty()
    complete = "game_id is not null and player_id is not null and player_club_id is not null and competition_id is not null"
    assert found.filter(f"(status = 'recovered') != ({complete})").isEmpty() and not found.filter("status = 'recovered'").isEmpty()
