"""Contract-driven cleaning of raw tables.

A :class:`Contract` declares, for one entity, the columns that must be present
(required), the key that must be unique, the defaults for missing values, the
per-column transforms and the columns to remove.  :func:`clean` turns a raw
DataFrame into the stage rows and the rejected rows in one lazy plan:

    reject rows missing a required value -> keep one row per key
    -> fill defaults -> transform -> remove columns

The order matters: a valid row always beats an invalid row with the same key,
and rejected rows keep their raw values.  Unknown columns pass through in their
original position.
"""

from __future__ import annotations

import marshal
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)
_UNORDERABLE = (T.MapType, T.VariantType) if hasattr(T, "VariantType") else (T.MapType,)


class ContractError(ValueError):
    """An input lacks a column its contract needs."""


@dataclass(frozen=True)
class Contract:
    """Cleaning rules for one entity.

    ``key`` empty means repeated rows are all kept.  ``defaults`` values are cast to
    the column's own type (so -1 in a string column becomes ``'-1'``).  ``transforms``
    run after the defaults and replace the column in place."""

    entity: str
    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    transforms: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    drop: tuple[str, ...] = ()

    def with_key(self, *key: str) -> Contract:
        """The same rules with another dedup key."""
        return replace(self, key=tuple(key))

    def signature(self) -> str:
        """A text that changes whenever the rules change, the code of transforms included."""
        transforms = {c: marshal.dumps(fn.__code__).hex() for c, fn in self.transforms.items()}
        defaults = {c: repr(v) for c, v in self.defaults.items()}
        return repr((self.entity, self.required, self.key, sorted(defaults.items()), sorted(transforms.items()), self.drop))

    def needed_columns(self) -> list[str]:
        seen = dict.fromkeys([*self.required, *self.key, *self.defaults, *self.transforms])
        return list(seen)


@dataclass(frozen=True)
class Cleaned:
    """The outputs of one cleaning run, all lazy."""

    stage: DataFrame
    rejects: DataFrame
    valid: DataFrame


def check_columns(df: DataFrame, contract: Contract) -> None:
    """Fail early, naming the entity, when the input lacks a needed column."""
    present = set(df.columns)
    missing = [c for c in contract.needed_columns() if c not in present]
    if missing:
        raise ContractError(f"{contract.entity}: input lacks column(s) {', '.join(missing)}")


def missing_value(df: DataFrame, columns: tuple[str, ...] | list[str]) -> Column:
    """True when any of ``columns`` is NULL, or NaN in a floating column.  Never NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    tests = []
    for name in columns:
        c = F.col(name)
        test = c.isNull()
        if isinstance(types[name], _FLOATING):
            test = test | F.isnan(c)
        tests.append(test)
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def reject_null_keys(df: DataFrame, required: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows with a missing required value, with all their raw columns."""
    return df.filter(missing_value(df, required))


def drop_null_keys(df: DataFrame, required: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows with every required value present."""
    return df.filter(~missing_value(df, required))


def dedup_by_key(df: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key: the first by all other columns ascending, NULLs last.

    The choice is deterministic, so reruns and repartitioning give the same rows.
    ``row_number() == 1`` is planned as a map-side group limit before the shuffle,
    so a key repeated on many rows is cut down to one row per task before it moves."""
    key = list(key)
    order = [
        F.col(f.name).asc_nulls_last()
        for f in df.schema.fields
        if f.name not in key and not isinstance(f.dataType, _UNORDERABLE)
    ]
    window = Window.partitionBy(*key).orderBy(*(order or [F.lit(0)]))
    marker = "__touchline_row"
    return df.withColumn(marker, F.row_number().over(window)).filter(F.col(marker) == 1).drop(marker)


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULLs by per-column constants cast to each column's type."""
    return df.fillna(dict(defaults)) if defaults else df


def clean(df: DataFrame, contract: Contract, valid_metrics: Observation | None = None) -> Cleaned:
    """Split a raw table into stage rows and rejected rows by ``contract``.

    With ``valid_metrics``, the number of valid rows (before dedup) is collected
    into that observation while the stage rows are computed."""
    check_columns(df, contract)
    rejects = reject_null_keys(df, contract.required)
    valid = drop_null_keys(df, contract.required)
    if valid_metrics is not None:
        valid = valid.observe(valid_metrics, F.count(F.lit(1)).alias("valid_rows"))
    kept = dedup_by_key(valid, contract.key) if contract.key else valid
    filled = fill_defaults(kept, contract.defaults)
    if contract.transforms:
        filled = filled.withColumns({c: fn(F.col(c)) for c, fn in contract.transforms.items()})
    return Cleaned(stage=filled.drop(*contract.drop), rejects=rejects, valid=valid)


def cleaning_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """One row: entity, raw_rows, rejected_rows, duplicate_rows and stage_rows.

    Keyed entities are counted per key first (a partial aggregate, so a hot key
    shrinks to one row per task before the shuffle), then summed.  The counts
    reconcile: raw = rejected + duplicates + stage."""
    check_columns(df, contract)
    bad = missing_value(df, contract.required).cast("bigint")
    if contract.key:
        per_key = df.groupBy(*contract.key).agg(
            F.count(F.lit(1)).alias("n"), F.sum(bad).alias("nb")
        )
        totals = per_key.agg(
            F.sum("n").alias("raw_rows"),
            F.sum("nb").alias("rejected_rows"),
            F.count_if(F.col("n") > F.col("nb")).alias("stage_rows"),
        )
    else:
        totals = df.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.sum(bad).alias("rejected_rows"),
            F.count_if(bad == 0).alias("stage_rows"),
        )
    return totals.select(
        F.lit(contract.entity).alias("entity"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce(F.col("raw_rows") - F.col("rejected_rows") - F.col("stage_rows"), F.lit(0))
        .cast("bigint")
        .alias("duplicate_rows"),
        F.col("stage_rows").cast("bigint").alias("stage_rows"),
    )
