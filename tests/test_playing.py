"""Records, absences, goals while playing and the dashboard table against plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.jobs import marts, queries
from touchline.jobs.common import stage_tables
from touchline.operators.neighbours import nearest
from touchline.plans import playing


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("leaf", [20, 5000])
def test_nearest_finds_every_neighbour(spark, leaf):
    """Made-up points, a third of them equal."""
    draw = np.random.default_rng(3)
    points = np.round(draw.normal(size=(900, 3)) * [1, 5, 0.1], 2)
    points[::3] = points[0]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double, c double")
    found = defaultdict(list)
    for r in nearest(df, "id", ["a", "b", "c"], 4, leaf).collect():
        found[r.id].append((r["rank"], r.other, r.distance))
    assert len(found) == len(points)
    for i, near in found.items():
        near.sort()
        apart = np.sqrt(((points - points[i]) ** 2).sum(1))
        assert [n for n, _, _ in near] == [1, 2, 3, 4] and len({o for _, o, _ in near} - {i}) == 4
        assert np.allclose([d for _, _, d in near], np.sort(np.delete(apart, i))[:4])
        assert np.allclose([apart[o] for _, o, _ in near], [d for _, _, d in near])
    assert nearest(df.limit(1), "id", ["a", "b", "c"]).count() == nearest(df.limit(0), "id", ["a", "b", "c"]).count() == 0


def test_similar_players(spark, sf0001):
    (appearances,) = stage_tables(spark, sf0001, "appearances")
    records = {r.player_id: np.array(r[1:]) for r in playing.playing_records(appearances).collect()}
    ids, values = list(records), np.stack(list(records.values()))
    assert np.allclose(values.mean(0), 0) and np.allclose(values.std(0), 1)
    for r in playing.similar_players(appearances).collect():
        apart = np.sqrt(((values - records[r.player_id]) ** 2).sum(1))
        assert r.distance == pytest.approx(apart[ids.index(r.similar_player_id)], abs=1e-9)
        assert r.distance <= np.sort(apart)[5] + 1e-9


def test_longest_absences(spark, sf0001):
    appearances, games = stage_tables(spark, sf0001, "appearances", "games")
    calendar = defaultdict(list)
    for g in games.collect():
        for club in {g.home_club_id, g.away_club_id}:
            calendar[club].append((g.date, g.game_id))
    played = defaultdict(set)
    for a in appearances.collect():
        played[a.player_id, a.player_club_id].add(a.game_id)
    expected = []
    for (player, club), ids in played.items():
        order = sorted(calendar[club])
        places = [n for n, (_, game) in enumerate(order) if game in ids]
        if not places:
            continue
        missed = [(b - a - 1, a) for a, b in zip(places, places[1:], strict=False)]
        most, after = max(missed, key=lambda m: (m[0], -m[1]), default=(0, 0))
        dates = (order[after + 1][0], order[after + most][0]) if most else (None, None)
        expected.append((player, club, len(places), sum(m for m, _ in missed), most, *dates))
    assert rows(playing.longest_absences(appearances, games)) == sorted(expected, key=str)


def brute_plus_minus(lineups, events):
    events = [e for e in events if e["minute"] is not None and e["game_id"] in {x["game_id"] for x in lineups}]
    on = {(x["game_id"], x["club_id"], x["player_id"]): -1e9 for x in lineups if x["type"] == "starting_lineup"}
    changes = sorted((e for e in events if e["type"] == "Substitutions"), key=lambda e: e["minute"])
    for e in changes:
        if e["player_in_id"] != -1:
            on.setdefault((e["game_id"], e["club_id"], e["player_in_id"]), e["minute"])
    total = defaultdict(lambda: [set(), 0, 0])
    goals = defaultdict(list)
    for e in events:
        if e["type"] == "Goals":
            goals[e["game_id"]].append(e)
    outs = defaultdict(list)
    for e in changes:
        outs[e["game_id"], e["club_id"], e["player_id"]].append(e["minute"])
    for who, start in on.items():
        end = min((m for m in outs[who] if m > start), default=1e9)
        total[who[2]][0].add(who[0])
        for e in goals[who[0]]:
            if start < e["minute"] <= end:
                total[who[2]][1 if e["club_id"] == who[1] else 2] += 1
    return sorted(((p, len(g), f, a, f - a) for p, (g, f, a) in total.items()), key=str)


def test_plus_minus(spark, sf0001):
    lineups, events = stage_tables(spark, sf0001, "game_lineups", "game_events")
    expected = brute_plus_minus([r.asDict() for r in lineups.collect()], [r.asDict() for r in events.collect()])
    assert rows(playing.player_plus_minus(lineups, events)) == expected


def test_goals_in_the_minute_of_a_substitution(spark):
    """A made-up game: player 1 leaves for 2 in minute 60, when a goal falls; 2 leaves and comes back."""
    lineups = spark.createDataFrame([(1, 7, 1, "starting_lineup"), (1, 8, 9, "starting_lineup")], "game_id long, club_id long, player_id long, type string")
    events = spark.createDataFrame(
        [(1, 7, 60, "Substitutions", 1, 2), (1, 7, 60, "Goals", 1, -1), (1, 8, 70, "Goals", 9, -1), (1, 7, 70, "Substitutions", 2, 1),
         (1, 7, 80, "Goals", 1, -1), (1, 7, None, "Goals", 1, -1), (2, 7, 5, "Goals", 1, -1)],
        "game_id long, club_id long, minute long, type string, player_id long, player_in_id long",
    )
    assert rows(playing.player_plus_minus(lineups, events)) == [(1, 1, 1, 0, 1), (2, 1, 0, 1, -1), (9, 1, 1, 2, -1)]


def test_dashboard(spark, sf0001):
    names = ("appearances", "players", "clubs", "competitions", "games", "player_valuations")
    tables = dict(zip(names, ([r.asDict() for r in t.collect()] for t in stage_tables(spark, sf0001, *names)), strict=True))
    players, clubs = {p["player_id"]: p for p in tables["players"]}, {c["club_id"]: c["name"] for c in tables["clubs"]}
    leagues, games = {c["competition_id"]: c["name"] for c in tables["competitions"]}, {g["game_id"]: g for g in tables["games"]}
    values = defaultdict(list)
    for v in tables["player_valuations"]:
        values[v["player_id"]].append((v["date"], v["market_value_in_eur"]))
    expected = []
    for a in tables["appearances"]:
        game, player, club = games.get(a["game_id"]), players.get(a["player_id"]), a["player_club_id"]
        side = "unknown" if game is None else "home" if club == game["home_club_id"] else "away" if club == game["away_club_id"] else "unknown"
        other = {"home": "away", "away": "home"}.get(side)
        result = None
        if other and None not in (game["home_club_goals"], game["away_club_goals"]):
            margin = game[f"{side}_club_goals"] - game[f"{other}_club_goals"]
            result = "win" if margin > 0 else "draw" if margin == 0 else "loss"
        date = a["date"]
        value = max((v for v in values[a["player_id"]] if date and v[0] <= date), default=(None, None))[1]
        expected.append((
            a["appearance_id"], date, date and date.year - (date.month < 7), a["player_id"],
            f"{player['first_name']} {player['last_name']}" if player else "Unknown", clubs.get(club, "Unknown"),
            leagues.get(a["competition_id"], "Unknown"), side, game[f"{other}_club_id"] if other else None, result,
            a["goals"], a["assists"], a["minutes_played"], value,
        ))
    assert rows(marts.dashboard_appearances(spark, sf0001)) == sorted(expected, key=str)


def test_transfers_above_peak(spark, sf0001):
    transfers, valuations = stage_tables(spark, sf0001, "transfers", "player_valuations")
    peak = {r.player_id: r.top for r in valuations.groupBy("player_id").agg(F.max("market_value_in_eur").alias("top")).collect()}
    counts = defaultdict(Counter)
    for t in transfers.collect():
        month = counts[t.transfer_date.month]
        month.update(transfers=1, valued=t.player_id in peak, above=t.player_id in peak and t.transfer_fee > peak[t.player_id])
    expected = [(m, c["transfers"], c["valued"], c["above"]) for m, c in counts.items()]
    assert rows(queries.transfers_above_peak(spark, sf0001)) == sorted(expected, key=str)
