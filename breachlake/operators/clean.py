"""Cleaning operators: names, types, fills, keep-first deduplication and policy-driven drops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.functions.dates import parse_timestamp
from breachlake.functions.flags import coerce_boolean
from breachlake.functions.numeric import is_missing
from breachlake.functions.text import normalize_name, normalize_text
from breachlake.operators.ordering import column_medians, work_table


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`; an empty or repeated result raises."""
    names = [normalize_name(c) for c in df.columns]
    check_clean_names(df.columns, names)
    return df.toDF(*names)


def check_clean_names(raw: Sequence[str], clean: Sequence[str]) -> None:
    """Raise when a cleaned name is empty or two raw names clean to the same name."""
    seen: dict[str, str] = {}
    for r, c in zip(raw, clean):
        if not c:
            raise ValueError(f"column name {r!r} cleans to an empty name")
        if c in seen:
            raise ValueError(f"columns {seen[c]!r} and {r!r} both clean to {c!r}")
        seen[c] = r


def coerce_booleans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the present boolean text columns to nullable booleans; an unknown spelling fails the job."""
    return df.withColumns({c: coerce_boolean(F.col(c), c) for c in columns if c in df.columns})


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns that are present; absent names are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text to UTC timestamps for the present columns; unparseable text becomes NULL."""
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in columns if c in df.columns})


def normalize_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim Unicode white space and lower-case the present columns; NULL stays NULL."""
    return df.withColumns({c: normalize_text(F.col(c)) for c in columns if c in df.columns})


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in doubles) with a per-column constant."""
    types = dict(df.dtypes)
    out = {}
    for c, v in values.items():
        if c not in types:
            continue
        missing = is_missing(F.col(c), types[c] in ("double", "float"))
        out[c] = F.when(missing, F.lit(v)).otherwise(F.col(c)).cast(types[c])
    return df.withColumns(out)


def fill_median(df: DataFrame, columns: Sequence[str], in_memory_limit: int | None = None) -> tuple[DataFrame, dict]:
    """Replace NULL and NaN with the column's exact median over all rows of ``df``.

    Returns the filled frame and the medians used. The medians are fitted statistics, one
    scalar per column, so they travel to the driver and back as literals.
    """
    cols = [c for c in columns if c in df.columns]
    medians = column_medians(df, cols, in_memory_limit)
    types = dict(df.dtypes)
    filled = {}
    for c in cols:
        if medians[c] is None:
            continue
        missing = is_missing(F.col(c), types[c] in ("double", "float"))
        filled[c] = F.when(missing, F.lit(float(medians[c]))).otherwise(F.col(c)).cast(types[c])
    return df.withColumns(filled), medians


#: Most repeated keys whose hashes are sent to every task (16 bytes or so each).
REPEATED_KEY_LIMIT = 1_000_000


def _repeated_hashes(df: DataFrame, key_hash: Column) -> DataFrame:
    """The values of ``key_hash`` that more than one row of ``df`` has, as ``_hash``."""
    hashes = df.select(key_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    return work_table(hashes.where("_n > 1").select("_hash"), "repeated_keys")


def surplus_rows(df: DataFrame, columns: Sequence[str], name: str, repeated_limit: int | None = None) -> DataFrame:
    """One row whose column ``name`` counts the rows beyond the first of each group that is equal in ``columns`` (NULLs and NaNs equal).

    Only rows whose hash occurs again are compared as they are, so a wide table isn't shuffled for a few repeats. With more
    than ``repeated_limit`` repeated hashes all rows are.
    """
    limit = REPEATED_KEY_LIMIT if repeated_limit is None else repeated_limit
    row_hash = F.xxhash64(*columns)
    repeated = _repeated_hashes(df, row_hash)
    if repeated.limit(limit + 1).count() <= limit:
        df = df.join(F.broadcast(repeated), row_hash == F.col("_hash"), "left_semi")
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias(name))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    clean: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    repeated_limit: int | None = None,
) -> DataFrame:
    """Keep the first row of each ``keys`` group in ``order_by`` order; NULL keys form one group.

    A first pass counts the hashes of the keys. Rows whose hash occurs once are first as they are and stay where they
    are, so a wide table is neither sorted nor shuffled for a few repeats. The other rows are compared exactly, by
    ``min_by(row, struct(order_by...))`` per key, a partial (map-side) aggregate that never gathers a group in one task.
    With more than ``repeated_limit`` repeated hashes all rows are compared. ``order_by`` must identify a row
    (the feeds' ``src_file, src_line`` do), and ``df`` must give the same rows whenever it is read.

    ``clean`` changes every row on its own, dropped repeats included, but neither ``keys`` nor ``order_by``. Given here, it
    runs once per row, after the rows have been told apart.
    """
    keys = list(keys)
    limit = REPEATED_KEY_LIMIT if repeated_limit is None else repeated_limit
    key_hash = F.xxhash64(*keys)
    repeated = _repeated_hashes(df, key_hash)
    found = repeated.limit(limit + 1).count()
    if found == 0:
        return clean(df)
    if found > limit:
        return _first_of_each(clean(df), keys, order_by)
    on = key_hash == F.col("_hash")
    alone, others = (clean(df.join(F.broadcast(repeated), on, how)) for how in ("left_anti", "left_semi"))
    return alone.unionByName(_first_of_each(others, keys, order_by))


def _first_of_each(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    firsts = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_by])).alias("_first")
    )
    return firsts.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def dedup_rows(df: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
    """Remove identical rows. With ``order_by``, rows are compared on every other column and
    the first in that order is kept whole; without it, plain ``distinct``."""
    if not order_by:
        return df.distinct()
    compare = [c for c in df.columns if c not in order_by]
    return keep_first(df, compare, order_by)


def filter_rows(df: DataFrame, required: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Drop rows NULL (or NaN) in any ``required`` column, then apply ``where``."""
    types = dict(df.dtypes)
    out = df
    for c in required:
        out = out.where(~is_missing(F.col(c), types[c] in ("double", "float")))
    if where is not None:
        out = out.where(where)
    return out


def policy_removals(policy: DataFrame, remove_actions: Sequence[str] = ("remover", "remover_do_ml")) -> list[str]:
    """Column names that a leakage policy removes. The policy is a small fixed configuration
    table (one row per audited column); its names drive a projection, so they are read here."""
    rows = policy.where(F.col("action").isin(*remove_actions)).select("column_name").distinct().collect()
    return sorted(r[0] for r in rows)


def apply_leakage_policy(
    df: DataFrame,
    policy: DataFrame,
    label: str,
    suffixes: Sequence[str] = ("_fin", "_mkt"),
) -> DataFrame:
    """Drop every column the policy removes, whatever its dataset, except ``label``;
    then drop every column ending in one of ``suffixes``. Column order is kept."""
    removed = set(policy_removals(policy)) - {label}
    keep = [
        c
        for c in df.columns
        if c not in removed and (c == label or not any(c.endswith(s) for s in suffixes))
    ]
    return df.select(*keep)


def numeric_columns(df: DataFrame, kinds: Sequence[type] = (T.DoubleType, T.LongType, T.IntegerType)) -> list[str]:
    """Names of the columns whose type is one of ``kinds``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(kinds))]
