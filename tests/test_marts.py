"""The four marts on small hand-made stage tables with worked-out answers."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import assert_rows_equal, rows_of
from touchline.plans import marts

D = dt.date


@pytest.fixture(scope="module")
def stage(spark):
    # Clubs, players, games and transfers below are made up for the test.
    competitions = spark.createDataFrame(
        [("L1", "Spain"), ("CUP", "International")], "competition_id string, country_name string"
    )
    clubs = spark.createDataFrame(
        [(1, "Alba", "L1"), (2, "Brio", "L1"), (3, "Coro", "CUP"), (4, "Duna", "L1")],
        "club_id bigint, name string, domestic_competition_id string",
    )
    players = spark.createDataFrame(
        [
            (10, "Ana", "Ruiz", "Spain", 1),
            (11, "Bo", "Lind", "Sweden", 1),
            (12, "Cy", "Mora", "Spain", 3),
            (13, "Di", "Paz", "Spain", 4),
        ],
        "player_id bigint, first_name string, last_name string, country_of_citizenship string, current_club_id bigint",
    )
    games = spark.createDataFrame(
        [
            (100, 2020, 1, 2, 3, 1),
            (101, 2020, 2, 1, 2, 2),
            (102, 2020, 1, 99, 0, 4),
            (103, 2021, 1, 2, None, None),
            (104, 2021, 3, 3, 2, 1),
        ],
        "game_id bigint, season bigint, home_club_id bigint, away_club_id bigint, "
        "home_club_goals bigint, away_club_goals bigint",
    )
    appearances = spark.createDataFrame(
        [
            (10, 1, D(2009, 6, 30), 1, 0, 1, 0, 90),
            (10, 1, D(2009, 7, 1), 2, 1, 0, 0, 90),
            (10, 1, D(2010, 1, 15), 1, 0, 0, 1, 45),
            (10, 2, D(2000, 3, 1), 0, 2, 0, 0, 60),
            (10, 99, D(2011, 8, 1), 5, 0, 0, 0, 90),
            (11, 1, None, 0, 0, 0, 0, 10),
            (77, 1, D(2009, 7, 1), 1, 0, 0, 0, 90),
        ],
        "player_id bigint, player_club_id bigint, date date, goals bigint, assists bigint, "
        "yellow_cards bigint, red_cards bigint, minutes_played bigint",
    )
    transfers = spark.createDataFrame(
        [
            (10, D(2008, 7, 1), "Brio", "Alba", 500),
            (10, D(2005, 7, 1), "Alba", "Brio", 200),
            (11, D(2019, 1, 10), "Duna", "Alba", -1),
            (12, D(2018, 8, 1), "Coro", "Coro", 70),
            (13, D(2020, 7, 1), "Alba", "Duna", 0),
            (77, D(2021, 7, 1), "Alba", "Elsewhere", 40),
        ],
        "player_id bigint, transfer_date date, from_club_name string, to_club_name string, transfer_fee bigint",
    )
    return dict(
        competitions=competitions,
        clubs=clubs,
        players=players,
        games=games,
        appearances=appearances,
        transfers=transfers,
    )


def test_clubs_stats_golden(stage):
    out = marts.clubs_stats(stage["clubs"], stage["games"])
    assert out.dtypes[-1] == ("win_percentage_total", "double")
    expected = [
        (1, "Alba", 2020, 3, 2, 3, 5, 5, 2, 7, 1, 0, 0, 1, 1, 0, 0.33),
        (1, "Alba", 2021, 1, 0, None, None, None, 0, None, 0, 0, 0, 0, 0, 0, 0.0),
        (2, "Brio", 2020, 2, 1, 2, 3, 2, 3, 5, 0, 0, 1, 0, 0, 1, 0.0),
        (2, "Brio", 2021, 1, None, 0, None, 0, None, None, 0, 0, 0, 0, 0, 0, 0.0),
        (3, "Coro", 2021, 1, 1, 2, 1, 1, 2, 1, 1, 0, 0, 0, 0, 1, 1.0),
    ]
    assert_rows_equal(rows_of(out), expected)


def test_clubs_stats_corrected_labels_swaps_only_conceded_by_role(stage):
    plain = {r.club_id * 10000 + r.season: r for r in marts.clubs_stats(stage["clubs"], stage["games"]).collect()}
    fixed = marts.clubs_stats(stage["clubs"], stage["games"], corrected_labels=True).collect()
    for r in fixed:
        p = plain[r.club_id * 10000 + r.season]
        assert r.goals_conceded_as_home == p.goals_conceded_as_away
        assert r.goals_conceded_as_away == p.goals_conceded_as_home
        assert r.total_goals_conceded == p.total_goals_conceded


def test_player_stats_golden(stage):
    out = marts.player_stats(stage["appearances"], stage["clubs"], stage["players"])
    assert dict(out.dtypes)["avg_goals_per_match"] == "decimal(25,2)"
    expected = [
        (10, "Alba", "8/9", "Ana Ruiz", 1, 0, 1, 0, 90, 1, Decimal("1.00"), 4, 3, 1, 1, 285),
        (10, "Alba", "9/10", "Ana Ruiz", 3, 1, 0, 1, 135, 2, Decimal("1.50"), 4, 3, 1, 1, 285),
        (10, "Brio", "99/0", "Ana Ruiz", 0, 2, 0, 0, 60, 1, Decimal("0.00"), 4, 3, 1, 1, 285),
        (11, "Alba", None, "Bo Lind", 0, 0, 0, 0, 10, 1, Decimal("0.00"), 0, 0, 0, 0, 10),
    ]
    assert_rows_equal(rows_of(out), expected)


def test_player_stats_padded_labels(stage):
    out = marts.player_stats(stage["appearances"], stage["clubs"], stage["players"], padded=True)
    assert sorted(r.temporada or "" for r in out.collect()) == ["", "08/09", "09/10", "99/00"]


def test_clubs_transfers_golden(stage):
    out = marts.clubs_transfers(stage["clubs"], stage["players"], stage["competitions"], stage["transfers"])
    expected = [(1, "Alba", 1, 1, 240, 500, -260), (3, "Coro", 0, 1, 70, 70, 0)]
    assert_rows_equal(rows_of(out), expected)


def test_transfers_summary_golden_in_order(stage):
    out = marts.transfers_summary(stage["players"], stage["transfers"])
    expected = [
        (10, "Ana Ruiz", D(2008, 7, 1), "Brio", "Alba", 500, 500),
        (10, "Ana Ruiz", D(2005, 7, 1), "Alba", "Brio", 200, 500),
        (11, "Bo Lind", D(2019, 1, 10), "Duna", "Alba", -1, -1),
        (12, "Cy Mora", D(2018, 8, 1), "Coro", "Coro", 70, 70),
        (13, "Di Paz", D(2020, 7, 1), "Alba", "Duna", 0, 0),
    ]
    assert_rows_equal([tuple(r) for r in out.collect()], expected)
