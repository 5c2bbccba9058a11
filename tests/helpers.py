"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from decimal import Decimal


def rows_of(df, columns=None):
    """Rows as tuples, in a stable order that tolerates NULLs."""
    columns = columns or df.columns
    values = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    return sorted(values, key=_sort_key)


def _sort_key(row):
    return tuple((v is None, _plain(v)) for v in row)


def _plain(v):
    if v is None:
        return ""
    if isinstance(v, (list, tuple)):
        return str(v)
    if isinstance(v, float) and math.isnan(v):
        return float("inf")
    if isinstance(v, Decimal):
        return float(v)
    return v


def same_values(a, b, tol=1e-9):
    """True when two rows hold equal values, floats within ``tol``."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float) or isinstance(x, Decimal) or isinstance(y, Decimal):
            fx, fy = float(x), float(y)
            if math.isnan(fx) and math.isnan(fy):
                continue
            if abs(fx - fy) > tol * max(1.0, abs(fx), abs(fy)):
                return False
        elif x != y:
            return False
    return True


def assert_rows_equal(actual, expected, tol=1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(actual, expected):
        assert same_values(got, want, tol), f"{got} != {want}"
