"""Rewrite nanosecond Parquet timestamps as microsecond timestamps Spark can read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.session import replace_mode

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def nanos_to_timestamp(col: Column) -> Column:
    """Nanoseconds since the epoch to a microsecond timestamp, truncated toward negative
    infinity (exact integer arithmetic; a double would lose digits at this magnitude)."""
    whole = col - F.pmod(col, F.lit(1000))
    return F.timestamp_micros(F.try_divide(whole, F.lit(1000)).cast("bigint"))


def normalize_timestamps(spark: SparkSession, source: str, target: str, columns: Sequence[str]) -> DataFrame:
    """Rewrite ``columns`` of the Parquet table at ``source`` as microsecond timestamps and
    write the table to ``target`` (overwriting); rows, column order and NULLs are unchanged.

    Nanosecond timestamps are read as ``bigint`` nanoseconds (Spark's reader rejects them
    otherwise); the setting is switched on for this job only and restored afterwards.
    """
    previous = spark.conf.get(_NANOS_AS_LONG, "false")
    spark.conf.set(_NANOS_AS_LONG, "true")
    try:
        df = spark.read.parquet(source)
        out = df.select(*[nanos_to_timestamp(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
        out.write.mode(replace_mode(spark, target)).option("outputTimestampType", "TIMESTAMP_MICROS").parquet(target)
    finally:
        spark.conf.set(_NANOS_AS_LONG, previous)
    return spark.read.parquet(target)
