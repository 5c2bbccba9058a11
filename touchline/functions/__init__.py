"""Column expressions shared by the cleaning contracts and the reports."""

from touchline.functions.columns import (
    as_timestamp,
    full_name,
    half_up_ratio,
    name_key,
    ratio,
    season_label,
    season_start,
    strip_leading_comma,
)

__all__ = [
    "as_timestamp",
    "full_name",
    "half_up_ratio",
    "name_key",
    "ratio",
    "season_label",
    "season_start",
    "strip_leading_comma",
]
