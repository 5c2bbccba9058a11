"""DuckDB SQL stating what each stage table and report holds, over the raw tables.

Each ``<name>.sql`` file is one SELECT over views named after the raw tables
(``games``, ``clubs``, ...) or their stage forms (``games_stage``, ...).  The
stage forms are written out once, in ``stage_<entity>.sql``, and put in front of
a report's SQL as common table expressions by :func:`over_raw_tables`.  The SQL
is an independent statement of the results, used to test the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files

from touchline.plans.contracts import ENTITIES


def sql_text(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name.removesuffix(".sql") for p in files(__package__).iterdir() if p.name.endswith(".sql"))


def over_raw_tables(name: str) -> str:
    """The SQL of ``name`` with the stage tables it reads defined in front of it."""
    sql = sql_text(name).strip().rstrip(";")
    needed = [e for e in ENTITIES if f"{e}_stage" in sql]
    if not needed:
        return sql
    ctes = ",\n".join(f"{e}_stage AS (\n{sql_text(f'stage_{e}').strip()}\n)" for e in needed)
    if sql[:4].upper() == "WITH":
        return f"WITH {ctes},\n{sql[4:].lstrip()}"
    return f"WITH {ctes}\n{sql}"
