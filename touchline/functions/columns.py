"""Built-in column expressions for football data.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation.  The one exception is ``name_key``, whose Unicode
normalisation has no built-in equivalent and runs as an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One comma at the start of the text and the white space after it
# (space, tab, line feed, vertical tab, form feed, carriage return).
LEADING_COMMA_PATTERN = "^,[ \\t\\n\\x0B\\f\\r]*"


def strip_leading_comma(text: Column) -> Column:
    """Cut one leading comma and the white space after it; other text stays."""
    return F.regexp_replace(text, LEADING_COMMA_PATTERN, "")


def as_timestamp(value: Column) -> Column:
    """Text, date or timestamp as a timestamp in the session time zone (a date keeps
    only its day: midnight)."""
    return value.cast("timestamp")


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def season_start(day: Column, start_month: int = 7) -> Column:
    """Start year of the season holding ``day``: seasons run from ``start_month`` to the
    month before it in the next year.  A NULL day gives NULL."""
    year = F.year(day)
    return F.when(F.month(day) >= start_month, year).otherwise(year - 1).cast("bigint")


def season_label(day: Column, padded: bool = False, start_month: int = 7) -> Column:
    """Season label ``s % 100 '/' (s + 1) % 100`` such as ``8/9``, ``9/10`` or ``99/0``;
    with ``padded`` each part has two digits (``08/09``, ``99/00``) so labels sort in
    time order.  A NULL day gives NULL."""
    start = season_start(day, start_month)
    first = (start % 100).cast("string")
    second = ((start + 1) % 100).cast("string")
    if padded:
        first, second = F.lpad(first, 2, "0"), F.lpad(second, 2, "0")
    return F.concat(first, F.lit("/"), second)


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, as a double.

    Computed in exact integer arithmetic for non-negative integer inputs, so that a
    ratio such as 29/200 = 0.145 always rounds to 0.15.  NULL when the denominator
    is 0 or either side is NULL."""
    scale = 10**places
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    # floor((2 * scale * n + d) / (2 * d)) is n / d rounded half up; the double quotient
    # of two exact integers lands on the integer exactly when the true quotient does.
    quotient = F.floor((num * (2 * scale) + den) / (den * 2))
    return F.when(den != 0, (quotient / scale).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


@F.pandas_udf(T.StringType())
def _nfkc_casefold(names: pd.Series) -> pd.Series:
    return names.map(
        lambda text: None if text is None else unicodedata.normalize("NFKC", text).strip().casefold(),
        na_action="ignore",
    )


def name_key(name: Column) -> Column:
    """Matching key for free-text names: Unicode NFKC form, surrounding white space
    trimmed, full case folding.  Composed and decomposed accents, case and blanks at
    either end do not matter; inner text must match."""
    return _nfkc_casefold(name)
