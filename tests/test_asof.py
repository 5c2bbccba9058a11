"""As-of lookups by day against a brute-force scan."""

import datetime as dt

import numpy as np
import pytest

from touchline.operators.asof import as_of_by_day


def brute(marks, day, same_day, forward):
    if forward:
        later = [(d, v) for d, v in marks if d > day or (same_day and d == day)]
        return min(later)[1] if later else None
    earlier = [(d, v) for d, v in marks if d < day or (same_day and d == day)]
    return max(earlier)[1] if earlier else None


@pytest.mark.parametrize("same_day", [True, False])
@pytest.mark.parametrize("forward", [True, False])
def test_as_of_by_day_matches_brute_force(spark, same_day, forward):
    rng = np.random.default_rng(5)
    base = dt.date(2020, 1, 1)
    marks = {}
    for key in range(6):
        days = sorted({int(x) for x in rng.integers(0, 60, size=int(rng.integers(0, 8)))})
        marks[key] = [(base + dt.timedelta(days=d), float(rng.integers(1, 100))) for d in days]
    # Key 6 never has a mark; key 0 asks many times on one day.
    asks = [(int(k), base + dt.timedelta(days=int(d))) for k, d in rng.integers(0, 7, size=(80, 2)) * [1, 9]]
    asks += [(0, base + dt.timedelta(days=30))] * 5
    mark_df = spark.createDataFrame([(k, d, v) for k, rows in marks.items() for d, v in rows], "k bigint, day date, v double")
    ask_df = spark.createDataFrame(asks, "k bigint, day date")
    got = {(r.k, r.day): r.v for r in as_of_by_day(mark_df, ask_df, ["k"], "day", "v", same_day, forward).collect()}
    assert set(got) == set(asks)
    for k, day in set(asks):
        assert got[(k, day)] == brute(marks.get(k, []), day, same_day, forward)


def test_rolling_form_matches_brute_force_with_several_games_a_day(spark):
    # Appearance rows are made up for the test.
    from touchline.plans.players import rolling_player_form

    rng = np.random.default_rng(9)
    rows = []
    for i in range(300):
        player = int(rng.integers(0, 4))
        day = dt.date(2021, 1, 1) + dt.timedelta(days=int(rng.integers(0, 20)))
        goals = None if i % 17 == 0 else int(rng.integers(0, 3))
        rows.append((f"A{i:03d}", player, day, int(rng.integers(1, 6)), goals, int(rng.integers(0, 91))))
    rows.append(("Z", 9, None, 1, 1, 90))
    df = spark.createDataFrame(rows, "appearance_id string, player_id bigint, date date, game_id bigint, goals bigint, minutes_played bigint")
    got = {r.appearance_id: (r.prior_appearances, r.form_goals, r.form_minutes) for r in rolling_player_form(df).collect()}
    want = {}
    for p in {r[1] for r in rows if r[2] is not None}:
        mine = sorted((r for r in rows if r[1] == p and r[2] is not None), key=lambda r: (r[2], r[3], r[0]))
        for i, r in enumerate(mine):
            prev = mine[max(0, i - 5):i]
            want[r[0]] = (len(prev), sum(x[4] or 0 for x in prev), sum(x[5] or 0 for x in prev))
    assert got == want
