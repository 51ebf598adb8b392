"""Intermediate tables in the session's shared folder, which survive the loss of an executor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from breachlake.session import work_dir

_MADE: set[str] = set()
_RECORDS: list[list[str]] = []


@contextmanager
def recorded(paths: list[str]) -> Iterator[None]:
    """Add the folders of all tables staged meanwhile to ``paths``."""
    _RECORDS.append(paths)
    try:
        yield
    finally:
        _RECORDS.pop()


def stage(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir``; the table read back, and its folder."""
    path = f"{work_dir(df.sparkSession)}/staged-{uuid4().hex}"
    df.write.parquet(path)
    _MADE.add(path)
    for paths in _RECORDS:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back, which cuts its lineage."""
    return stage(df)[0]


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table that :func:`stage` wrote in this run and that nothing reads any more."""
    if path in _MADE:
        _MADE.remove(path)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def staged_alone(make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make`` returns, staged. Tables staged on the way to it are removed, so that they don't fill the disk."""
    on_the_way: list[str] = []
    with recorded(on_the_way):
        made = make()
    table = staged(made)
    for path in on_the_way:
        discard(made.sparkSession, path)
    return table
