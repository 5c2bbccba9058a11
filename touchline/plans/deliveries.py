"""Later deliveries of the raw tables, applied to existing stage tables and marts.

A delivery only adds rows: a key that the stage table already has keeps its row.  So the new stage rows are
written beside the old ones, which are not touched, and only the clubs and players that the new rows concern
are computed again in the marts.  Tables, rejects and marts change together, along with the delivery's name,
by which a delivery that comes again is recognised."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from touchline.operators.quality import clean
from touchline.plans.contracts import CONTRACTS
from touchline.plans.flow import MART_INPUTS, MARTS
from touchline.sources.tables import State, Table, TableStore


def _ids(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """The values of ``columns``, all in one column ``name``."""
    return reduce(DataFrame.union, [rows.select(rows[c].alias(name)) for c in columns]).distinct()


def _within(rows: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """Rows that have a value of ``wanted`` (one column) in any of ``columns``, each row once."""
    (key,) = wanted.columns
    found, rest = [], rows
    for column in columns:
        on = rest[column] == wanted[key]
        found.append(rest.join(wanted, on, "left_semi"))
        rest = rest.join(wanted, on, "left_anti")
    return reduce(DataFrame.union, found)


def _clubs_stats(new: Mapping[str, DataFrame], all_: Mapping[str, DataFrame]) -> tuple[str, dict[str, DataFrame]]:
    clubs = _ids(new["games"], "id", "home_club_id", "away_club_id").union(_ids(new["clubs"], "id", "club_id")).distinct()
    return "club_id", {
        "clubs": _within(all_["clubs"], clubs, "club_id"),
        "games": _within(all_["games"], clubs, "home_club_id", "away_club_id"),
    }


def _player_stats(new: Mapping[str, DataFrame], all_: Mapping[str, DataFrame]) -> tuple[str, dict[str, DataFrame]]:
    at_new_clubs = _within(all_["appearances"], _ids(new["clubs"], "id", "club_id"), "player_club_id")
    changed = (new["appearances"], at_new_clubs, new["players"])
    players = reduce(DataFrame.union, [_ids(rows, "id", "player_id") for rows in changed]).distinct()
    return "player_id", {
        "appearances": _within(all_["appearances"], players, "player_id"),
        "clubs": all_["clubs"],
        "players": _within(all_["players"], players, "player_id"),
    }


def _clubs_transfers(new: Mapping[str, DataFrame], all_: Mapping[str, DataFrame]) -> tuple[str, dict[str, DataFrame]]:
    clubs = all_["clubs"]
    changed = (
        _within(clubs, _ids(new["transfers"], "id", "from_club_name", "to_club_name"), "name"),
        _within(clubs, _ids(new["players"], "id", "current_club_id"), "club_id"),
        _within(clubs, _ids(new["competitions"], "id", "competition_id"), "domestic_competition_id"),
        new["clubs"],
    )
    ids = reduce(DataFrame.union, [_ids(rows, "id", "club_id") for rows in changed]).distinct()
    clubs = _within(clubs, ids, "club_id")
    return "club_id", {
        "clubs": clubs,
        "players": _within(all_["players"], ids, "current_club_id"),
        "competitions": all_["competitions"],
        "transfers": _within(all_["transfers"], _ids(clubs, "id", "name"), "from_club_name", "to_club_name"),
    }


def _transfers_summary(new: Mapping[str, DataFrame], all_: Mapping[str, DataFrame]) -> tuple[str, dict[str, DataFrame]]:
    players = _ids(new["transfers"], "id", "player_id").union(_ids(new["players"], "id", "player_id")).distinct()
    return "player_id", {e: _within(all_[e], players, "player_id") for e in ("players", "transfers")}


#: For each mart, the key whose groups a delivery changes, and the stage rows that these groups need.
CHANGED = {
    "clubs_stats": _clubs_stats,
    "player_stats": _player_stats,
    "clubs_transfers": _clubs_transfers,
    "transfers_summary": _transfers_summary,
}


def _stage_part(store: TableStore, raw: DataFrame, entity: str) -> tuple[Table, Table]:
    """Write a delivery's new stage rows and its rejects."""
    contract = CONTRACTS[entity]
    cleaned = clean(raw, contract)
    rows = cleaned.stage
    if contract.key and store.find("stage", f"{entity}_stage"):
        known = store.read("stage", f"{entity}_stage").select(*contract.key)
        rows = rows.join(known, list(contract.key), "left_anti").select(rows.columns)
    return store.write(rows, "stage", f"{entity}_stage"), store.write(cleaned.rejects, "rejects", f"{entity}_stage_errors")


def _mart(store: TableStore, name: str, new: Mapping[str, DataFrame], all_: Mapping[str, DataFrame]) -> Table:
    """Write a mart in which the groups that ``new`` rows change are computed again."""
    current = store.find("analytics", name)
    if current is None:
        return store.write(MARTS[name](*[all_[e] for e in MART_INPUTS[name]]), "analytics", name)
    key, inputs = CHANGED[name](new, all_)
    again = store.write(MARTS[name](*[inputs[e] for e in MART_INPUTS[name]]), "analytics", name)
    # A group that was there before and has no new rows stays as it is; no group ever goes.
    others = store.load(current).join(store.load(again).select(key).distinct(), key, "left_anti")
    return store.write(others, "analytics", name).plus(again)


def apply_delivery(store: TableStore, raw: Mapping[str, DataFrame], delivery: str) -> State:
    """Add a delivery of all raw tables to the stage tables, reject sets and marts of ``store``, which may be
    empty.  Returns the new state.  A delivery that the store already holds changes nothing.

    The tables are those that one run over the rows of all deliveries could give; of rows with the same key,
    one from the earliest delivery stays."""
    before = store.state()
    if delivery in before.deliveries:
        return before
    changes: dict[str, Table] = {}
    new, all_ = {}, {}
    for entity, rows in raw.items():
        part, rejects = _stage_part(store, rows, entity)
        for name, added in ((f"stage/{entity}_stage", part), (f"rejects/{entity}_stage_errors", rejects)):
            changes[name] = before.tables[name].plus(added) if name in before.tables else added
        new[entity], all_[entity] = store.load(part), store.load(changes[f"stage/{entity}_stage"])
    for name in MARTS:
        changes[f"analytics/{name}"] = _mart(store, name, new, all_)
    return store.commit(changes, delivery)


def row_counts(state: State) -> dict[tuple[str, str], int]:
    """Rows of the stage and analytics tables of a state, by layer and name."""
    names = [(n.split("/")[0], n.split("/")[1], t.rows) for n, t in state.tables.items()]
    return {(layer, name): rows for layer, name, rows in names if layer != "rejects"}
