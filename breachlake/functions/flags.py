"""Flags, bands, ratios and strict boolean coercion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachlake.functions.numeric import round_half_even
from breachlake.functions.text import strip_space

TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def coerce_boolean(col: Column, name: str) -> Column:
    """Boolean text to a nullable boolean; any unknown spelling stops the job.

    Trimmed, case-insensitive true/t/yes/y/1 and false/f/no/n/0; NULL stays NULL.
    The check runs on the executors through ``raise_error``, so no value reaches the driver.
    """
    if col is None:
        raise ValueError("column required")
    word = F.lower(strip_space(col.cast("string")))
    return (
        F.when(col.isNull(), F.lit(None).cast("boolean"))
        .when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"not a boolean in {name}: "), col.cast("string")))
        )
        .cast("boolean")
    )


def category_flag(col: Column, values: Sequence[str]) -> Column:
    """1 when the value is one of ``values``, else 0 (NULL gives 0)."""
    return F.when(col.isin(*values), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0; a NULL predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def band(col: Column, edges: Sequence[float], labels: Sequence[str], null_label: str) -> Column:
    """Label by upper edges: below ``edges[i]`` gives ``labels[i]``, the rest ``labels[-1]``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    expr = F.when(col.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(col < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def safe_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` rounded half to even; 0 when ``den`` is 0 or either side is NULL."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(round_half_even(ratio, places), F.lit(0.0))


def rounded_delta(after: Column, before: Column, places: int = 4) -> Column:
    """``after - before`` rounded half to even; NULL when either side is NULL."""
    return round_half_even(after.cast("double") - before.cast("double"), places)
