"""Cleaning rules on small hand-built raw tables with odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from touchline.operators.quality import ContractError, clean, cleaning_counts
from touchline.plans.contracts import CLUB_GAMES_BY_SIDE, CONTRACTS
from touchline.plans.stage import run_stage
from touchline.sources.tables import TableStore

# All club, player and event rows in this module are made up for the test.
CLUBS = "club_id bigint, name string, domestic_competition_id string, coach_name string, url string, extra string"


def test_each_missing_required_value_is_rejected_once_with_raw_values(spark):
    raw = spark.createDataFrame(
        [
            (1, "Alba", "L1", None, "u1", "x"),
            (None, "Brio", "L1", "C", "u2", "y"),
            (3, None, "L1", "C", "u3", "z"),
            (4, "Duna", None, None, "u4", None),
            (None, None, None, None, None, None),
        ],
        CLUBS,
    )
    out = clean(raw, CONTRACTS["clubs"])
    assert rows_of(out.rejects) == rows_of(raw.filter("club_id IS NULL OR name IS NULL OR domestic_competition_id IS NULL"))
    assert out.rejects.columns == raw.columns
    assert rows_of(out.stage) == [(1, "Alba", "L1", "Unknown", "x")]


def test_unknown_columns_pass_through_in_place(spark):
    raw = spark.createDataFrame([(1, "Alba", "L1", "Zed", "u", "kept")], CLUBS)
    assert clean(raw, CONTRACTS["clubs"]).stage.columns == ["club_id", "name", "domestic_competition_id", "coach_name", "extra"]


def test_valid_row_beats_invalid_row_with_the_same_key(spark):
    raw = spark.createDataFrame([(1, None, "L1", "A", "u", None), (1, "Alba", "L1", "B", "u", None)], CLUBS)
    out = clean(raw, CONTRACTS["clubs"])
    assert rows_of(out.stage) == [(1, "Alba", "L1", "B", None)]
    assert out.rejects.count() == 1


def test_dedup_prefers_known_values_and_is_stable(spark):
    raw = spark.createDataFrame([(1, "Alba", "L1", None, "u", None), (1, "Alba", "L1", "Zed", "u", None)], CLUBS)
    assert rows_of(clean(raw, CONTRACTS["clubs"]).stage) == [(1, "Alba", "L1", "Zed", None)]
    shuffled = raw.repartition(7).union(raw.limit(0))
    assert rows_of(clean(shuffled, CONTRACTS["clubs"]).stage) == rows_of(clean(raw, CONTRACTS["clubs"]).stage)


def test_club_games_key_keeps_one_side_and_by_side_keeps_both(spark):
    raw = spark.createDataFrame(
        [(7, 2, 1, None, None, 1, 0, None, None, "Away"), (7, 1, 0, 3, "M", 2, 1, None, None, "Home")],
        "game_id bigint, club_id bigint, own_goals bigint, own_position bigint, own_manager_name string, "
        "opponent_id bigint, opponent_goals bigint, opponent_position bigint, opponent_manager_name string, hosting string",
    )
    one = clean(raw, CONTRACTS["club_games"]).stage.collect()
    assert [(r.game_id, r.club_id) for r in one] == [(7, 1)]
    both = clean(raw, CLUB_GAMES_BY_SIDE).stage
    assert sorted((r.club_id, r.own_position, r.own_manager_name) for r in both.collect()) == [
        (1, 3, "M"),
        (2, -1, "Unknown"),
    ]


def test_repeated_rows_stay_and_nan_is_rejected(spark):
    raw = spark.createDataFrame(
        [(5, dt.date(2020, 1, 1), 100.0, 1, "L1"), (5, dt.date(2020, 1, 1), 100.0, 1, "L1"), (6, dt.date(2020, 1, 1), float("nan"), 1, "L1")],
        "player_id bigint, date date, market_value_in_eur double, current_club_id bigint, "
        "player_club_domestic_competition_id string",
    )
    out = clean(raw, CONTRACTS["player_valuations"])
    assert out.stage.count() == 2
    rejected = out.rejects.collect()
    assert len(rejected) == 1 and math.isnan(rejected[0].market_value_in_eur)
    counts = cleaning_counts(raw, CONTRACTS["player_valuations"]).first()
    assert (counts.raw_rows, counts.rejected_rows, counts.duplicate_rows, counts.stage_rows) == (3, 1, 0, 2)


def test_event_description_cut_and_default(spark):
    texts = [", Header", ",, x", " , x", ",", None, ",\t\x0bY", "no comma"]
    raw = spark.createDataFrame(
        [(f"E{i}", i, 1, 1, t, None, None, dt.date(2020, 1, 1)) for i, t in enumerate(texts)],
        "game_event_id string, game_id bigint, club_id bigint, player_id bigint, description string, "
        "player_in_id bigint, player_assist_id bigint, date date",
    )
    out = {r.game_event_id: r for r in clean(raw, CONTRACTS["game_events"]).stage.collect()}
    assert [out[f"E{i}"].description for i in range(len(texts))] == ["Header", ", x", " , x", "", "N/A", "Y", "no comma"]
    assert {out["E0"].player_in_id, out["E0"].player_assist_id} == {-1}
    assert "date" not in clean(raw, CONTRACTS["game_events"]).stage.columns


@pytest.mark.parametrize(
    "ddl, value, expected",
    [
        ("string", None, dt.datetime(2099, 12, 31, 23, 59, 59)),
        ("timestamp_ntz", None, dt.datetime(2099, 12, 31, 23, 59, 59)),
        ("date", None, dt.datetime(2099, 12, 31, 0, 0, 0)),
        ("string", "2030-06-30 12:00:00", dt.datetime(2030, 6, 30, 12, 0, 0)),
    ],
)
def test_contract_expiry_default_takes_the_column_type(spark, ddl, value, expected):
    raw = spark.createDataFrame(
        [(1, "Ana", "Ruiz", "Spain", 3, value, None)],
        f"player_id bigint, first_name string, last_name string, country_of_citizenship string, "
        f"current_club_id bigint, contract_expiration_date {ddl}, height_in_cm bigint",
    ).withColumns({"market_value_in_eur": F.lit(None).cast("bigint"), "sub_position": F.lit(None).cast("string"),
                   "foot": F.lit(None).cast("string"), "country_of_birth": F.lit(None).cast("string")})
    row = clean(raw, CONTRACTS["players"]).stage.first()
    assert row.contract_expiration_date == expected
    assert (row.height_in_cm, row.market_value_in_eur, row.foot) == (0, 0, "Unknown")


def test_missing_required_column_names_the_entity(spark):
    raw = spark.createDataFrame([(1, "Alba")], "club_id bigint, name string")
    with pytest.raises(ContractError, match="clubs: .*domestic_competition_id"):
        clean(raw, CONTRACTS["clubs"])


def test_rejects_round_trip_and_rerun_replaces_them(spark, tmp_path, caplog):
    store = TableStore(spark, str(tmp_path / "wh"))
    # Made-up club rows with awkward text: quotes, commas, line breaks, blanks at the ends.
    awkward = 'x "y", z\nsecond line'
    raw = spark.createDataFrame(
        [(None, awkward, "L1", "  padded  ", "", None), (2, "Brio", "L1", None, "u", None)], CLUBS
    )
    with caplog.at_level("INFO", logger="touchline.stage"):
        first = run_stage(store, raw, CONTRACTS["clubs"])
    assert (first.rejected_rows, first.stage_rows, first.valid_rows) == (1, 1, 1)
    assert "clubs_stage: 1 rows rejected" in caplog.text
    back = store.read_rejects("clubs", raw.schema).collect()
    assert [tuple(r) for r in back] == [(None, awkward, "L1", "  padded  ", "", None)]
    second = run_stage(store, raw.filter("club_id IS NOT NULL"), CONTRACTS["clubs"])
    assert second.rejected_rows == 0
    assert store.read_rejects("clubs", raw.schema).count() == 0
    assert store.read("stage", "clubs_stage").count() == 1
