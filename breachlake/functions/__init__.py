"""Column-level functions: every one returns a ``Column`` and stays inside whole-stage codegen."""

from breachlake.functions.dates import date_parts, elapsed_days, parse_timestamp, weekday_name
from breachlake.functions.flags import (
    band,
    category_flag,
    coerce_boolean,
    rounded_delta,
    safe_ratio,
    threshold_flag,
)
from breachlake.functions.numeric import finite, is_missing, round_half_even

__all__ = [
    "band",
    "category_flag",
    "coerce_boolean",
    "date_parts",
    "elapsed_days",
    "finite",
    "is_missing",
    "parse_timestamp",
    "rounded_delta",
    "round_half_even",
    "safe_ratio",
    "threshold_flag",
    "weekday_name",
]
