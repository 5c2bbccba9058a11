"""Reports with no exact SQL statement, checked against brute-force answers,
error bounds or held-out accuracy on the sf0.01 tables."""

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_graph import exact_pagerank, union_find
from touchline.jobs import reports
from touchline.jobs.common import stage_tables


def key(text):
    return None if text is None else unicodedata.normalize("NFKC", text).strip().casefold()


@pytest.fixture(scope="module")
def stage(spark, sf001):
    names = ["clubs", "transfers", "competitions", "appearances", "player_valuations", "games", "players"]
    return dict(zip(names, stage_tables(spark, sf001, *names)))


def resolved_ids(clubs):
    ids = defaultdict(set)
    for c in clubs:
        ids[key(c.name)].add(c.club_id)
    return {k: next(iter(v)) for k, v in ids.items() if len(v) == 1}


def test_club_name_resolution_matches_brute_force(spark, sf001, stage):
    unique = resolved_ids(stage["clubs"].collect())
    got = Counter(tuple(r) for r in reports.transfer_club_resolution(spark, sf001).collect())
    want = Counter(
        (t.player_id, t.transfer_date, t.from_club_name, t.to_club_name, t.transfer_fee,
         unique.get(key(t.from_club_name)), unique.get(key(t.to_club_name)))
        for t in stage["transfers"].collect()
    )
    assert got == want
    assert any(v[5] is not None for v in got)


def test_name_key_ignores_case_blanks_and_unicode_form(spark):
    # Made-up spellings of one club name: decomposed accent, upper case, padding.
    df = spark.createDataFrame([("Fc Göteborg",), ("FC GÖTEBORG  ",), (" fc göteborg",), ("FC Gothenburg",)], "n string")
    from touchline.functions.columns import name_key

    keys = [r.k for r in df.select(name_key(F.col("n")).alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] != keys[3]


def test_country_flows_match_brute_force(spark, sf001, stage):
    unique = resolved_ids(stage["clubs"].collect())
    country_of_comp = {c.competition_id: c.country_name for c in stage["competitions"].collect()}
    country = {c.club_id: country_of_comp.get(c.domestic_competition_id) for c in stage["clubs"].collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for t in stage["transfers"].collect():
        a, b = unique.get(key(t.from_club_name)), unique.get(key(t.to_club_name))
        if a is None or b is None or country.get(a) is None or country.get(b) is None:
            continue
        w = want[(country[a], country[b])]
        w[0] += 1
        if t.transfer_fee > 0:
            w[1] += 1
            w[2] += t.transfer_fee
    got = {(r.from_country, r.to_country): [r.transfers, r.paid_transfers, r.total_fee]
           for r in reports.transfer_flows_between_countries(spark, sf001).collect()}
    assert got == dict(want)


def test_name_collisions_match_brute_force(spark, sf001, stage):
    groups = defaultdict(lambda: (set(), set()))
    for c in stage["clubs"].collect():
        groups[key(c.name)][0].add(c.club_id)
        groups[key(c.name)][1].add(c.name)
    want = {k: (len(ids), sorted(ids), len(names)) for k, (ids, names) in groups.items() if len(ids) >= 2}
    got = {r.name_key: (r.clubs, r.club_ids, r.spellings) for r in reports.club_name_collisions(spark, sf001).collect()}
    assert got == want


def season(day):
    return day.year if day.month >= 7 else day.year - 1


def test_approx_distinct_players_within_bound(spark, sf001, stage):
    exact = defaultdict(set)
    rows = Counter()
    for a in stage["appearances"].select("competition_id", "date", "player_id").collect():
        if a.date is not None:
            exact[(a.competition_id, season(a.date))].add(a.player_id)
            rows[(a.competition_id, season(a.date))] += 1
    got = {(r.competition_id, r.season_start): r for r in reports.approx_distinct_players(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, players in exact.items():
        assert abs(got[k].approx_players - len(players)) <= 0.15 * len(players) + 1
        assert got[k].appearances == rows[k]


def test_approx_quantiles_within_rank_bound(spark, sf001, stage):
    by_year = defaultdict(list)
    for v in stage["player_valuations"].collect():
        by_year[v.date.year].append(v.market_value_in_eur)
    for r in reports.approx_value_quantiles(spark, sf001).collect():
        values = np.sort(by_year[r.year])
        n = len(values)
        assert r.valuations == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank = np.searchsorted(values, v, side="right")
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_pagerank_of_transfer_network_matches_linear_solve(spark, sf001, stage):
    edges = Counter((t.from_club_name, t.to_club_name) for t in stage["transfers"].collect())
    want = exact_pagerank([(a, b, w) for (a, b), w in edges.items()])
    got = {r.club_name: r for r in reports.transfer_network_pagerank(spark, sf001).collect()}
    assert set(got) == set(want)
    for name, rank in want.items():
        assert abs(got[name].rank - rank) <= 1e-6 * rank
    assert got[next(iter(got))].in_moves == sum(w for (a, b), w in edges.items() if b == next(iter(got)))


def test_components_of_transfer_network_match_union_find(spark, sf001, stage):
    pairs = [(t.from_club_name, t.to_club_name) for t in stage["transfers"].collect()]
    labels = union_find(pairs)
    sizes = Counter(labels.values())
    got = {r.club_name: (r.component, r.component_size) for r in reports.transfer_network_components(spark, sf001).collect()}
    assert got == {n: (c, sizes[c]) for n, c in labels.items()}


def test_match_outcome_model_beats_training_frequencies(spark, sf001, stage):
    out = reports.match_outcome_model(spark, sf001).collect()
    games = {g.game_id: g for g in stage["games"].collect()}

    def outcome(g):
        return "home" if g.home_club_goals > g.away_club_goals else "draw" if g.home_club_goals == g.away_club_goals else "away"

    scored = [g for g in games.values() if g.home_club_goals is not None and g.away_club_goals is not None
              and g.home_club_id != g.away_club_id]
    train = Counter(outcome(g) for g in scored if g.season is not None and g.season <= 2022)
    test = {g.game_id for g in scored if g.season is not None and 2023 <= g.season <= 2025}
    assert {r.game_id for r in out} == test
    total = sum(train.values())
    loss = base = 0.0
    for r in out:
        probs = {"home": r.p_home, "draw": r.p_draw, "away": r.p_away}
        assert abs(sum(probs.values()) - 1) < 1e-6 and all(0 <= p <= 1 for p in probs.values())
        assert r.predicted == max(("home", "draw", "away"), key=lambda o: (probs[o], -("home", "draw", "away").index(o)))
        y = outcome(games[r.game_id])
        loss -= math.log(probs[y])
        base -= math.log(train[y] / total)
    assert loss / len(out) < base / len(out)


def test_exact_median_survives_ties_and_tiny_years(spark):
    import datetime as dt

    from touchline.plans.valuations import valuation_summary_by_year

    rng = np.random.default_rng(3)
    rows = []
    for year, n in ((2001, 1), (2002, 2), (2003, 3), (2004, 5000)):
        values = rng.choice([1e5, 2e5, 2.5e5, 1e6], size=n) if year == 2004 else rng.integers(1, 9, size=n) * 1e5
        rows += [(int(i), dt.date(year, 3, 1), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "player_id bigint, date date, market_value_in_eur double")
    got = {r.year: r.median_value for r in valuation_summary_by_year(df, accuracy=100).collect()}
    for year in (2001, 2002, 2003, 2004):
        assert got[year] == float(np.median([v for _, d, v in rows if d.year == year]))


def test_approx_teammates_close_to_brute_force(spark, sf001, stage):
    groups = defaultdict(set)
    for a in stage["appearances"].select("player_id", "game_id", "player_club_id").collect():
        groups[(a.game_id, a.player_club_id)].add(a.player_id)
    mates = defaultdict(set)
    shared = Counter()
    for members in groups.values():
        for p in members:
            mates[p] |= members - {p}
            shared[p] += len(members) > 1
    got = {r.player_id: r for r in reports.approx_teammate_counts(spark, sf001).collect()}
    assert set(got) == set(mates)
    for p, others in mates.items():
        assert got[p].shared_games == shared[p]
        assert abs(got[p].approx_teammates - len(others)) <= 0.05 * len(others) + 1


@pytest.mark.parametrize("lo, hi", [(0.0, 1.0), (900.0, 950.0), (5.0, 5.0), (2.0, 9.0), (6.0, 7.0)])
def test_medians_stay_exact_when_the_guessed_bounds_miss(spark, lo, hi):
    from touchline.plans.valuations import exact_medians

    values = {2019: [5.0], 2020: [3.0, 5.0, 5.0, 8.0], 2021: [1.0, 4.0, 6.0, 100.0], 2022: [7.0, 7.0, 2.0, None]}
    rows = spark.createDataFrame([(y, v) for y, vs in values.items() for v in vs], "year int, v double")
    bounds = spark.createDataFrame([(y, lo, hi) for y in values], "year int, lo double, hi double")
    want = {y: float(np.median([v for v in vs if v is not None])) for y, vs in values.items()}
    assert {r.year: r.median_value for r in exact_medians(rows, bounds).collect()} == want
