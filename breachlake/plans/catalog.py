"""The lake: raw feed tables plus Parquet layers materialised under one shared root.

Every layer table is written once per session and read back, which cuts the plan lineage
(an executor loss re-reads Parquet instead of recomputing Silver from raw) and lets later
reports reuse Silver instead of rebuilding it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from breachlake.session import input_bytes, path_exists, replace_mode, side_by_side, size_listings, size_shuffles, use_utc, work_dir


class Lake:
    """Raw tables under ``raw_root`` (``<raw_root>/<name>.parquet``) and layers under ``root``."""

    def __init__(self, spark: SparkSession, raw_root: str, root: str | None = None):
        use_utc(spark)
        size_listings(spark)
        self.spark = spark
        self.raw_root = raw_root.rstrip("/")
        if root is None:
            tag = hashlib.sha1(os.path.abspath(self.raw_root).encode()).hexdigest()[:12]
            root = f"{work_dir(spark)}/lake-{tag}"
        self.root = root.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.raw_root}/{name}.parquet")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(layer, name)}/_SUCCESS")

    def save(self, layer: str, name: str, write: Callable[[str], object]) -> str:
        """Let ``write`` fill the folder of ``layer/name``, overwriting what is there, and return the folder."""
        path = self.path(layer, name)
        replace_mode(self.spark, path)
        write(path)
        return path

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Overwrite ``layer/name`` with ``df`` and return the table read back."""
        return self.spark.read.parquet(self.save(layer, name, df.write.mode("overwrite").parquet))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def product(self, layer: str, name: str, write: Callable[[str], object], rebuild: bool = False) -> str:
        """The folder of ``layer/name``, filled by ``write`` unless it is up to date."""
        if rebuild or not self.exists(layer, name):
            self.save(layer, name, write)
        return self.path(layer, name)

    def look_at(self, source: str, content: DataFrame | None = None) -> None:
        """Take note of something outside the lake that a table is made from. Within one session nothing depends on it."""

    def together(self, *jobs: Callable[[], object]) -> list:
        """The results of ``jobs``, which run at the same time and make different products, none from another."""
        return side_by_side(self.spark, *jobs)

    def table(self, layer: str, name: str, build: Callable[[], DataFrame], rebuild: bool = False) -> DataFrame:
        """Read ``layer/name`` when this session already wrote it, else build and write it."""
        return self.spark.read.parquet(self.product(layer, name, lambda path: build().write.mode("overwrite").parquet(path), rebuild))


_LAKES: dict[tuple[str, str], Lake] = {}


def lake_for(spark: SparkSession, raw_root: str) -> Lake:
    """One lake per (session, raw folder), so reports share the layers built before them."""
    key = (spark.sparkContext.applicationId, os.path.abspath(raw_root))
    if key not in _LAKES:
        _LAKES[key] = Lake(spark, raw_root)
        size_shuffles(spark, input_bytes(spark, raw_root))
    else:
        use_utc(spark)
    return _LAKES[key]


class BronzeLake(Lake):
    """A lake whose feeds are read from its own Bronze tables instead of raw Parquet.

    Bronze rows carry their drop file; the position inside the file is the Parquet row index,
    since the rows of one CSV file are written together and in file order. Configuration tables still come from
    ``config_root``.
    """

    def __init__(self, spark: SparkSession, config_root: str, root: str, feeds: tuple[str, ...]):
        super().__init__(spark, config_root, root)
        self.feeds = feeds

    def raw(self, name: str) -> DataFrame:
        if name not in self.feeds:
            return super().raw(name)
        from pyspark.sql import functions as F

        bronze = self.spark.read.parquet(self.path("bronze", name))
        audit = [c for c in bronze.columns if c.startswith("_")]
        return bronze.select(
            *[c for c in bronze.columns if c not in audit],
            F.col("_source_file").alias("src_file"),
            F.col("_metadata.row_index").cast("bigint").alias("src_line"),
        )
