"""Allow and block lists for URLs: a blocked Bloom filter before an exact hash join.

List entries are canonical URLs: a host, which also covers its subdomains, and the start of a path. A URL can
only fit entries made of an ending of its host and a beginning of its path. The filter drops nearly all of these
that are not listed; the exact join removes those that it lets through by mistake.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path and verdict of the standing rules.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Verdict on URLs that no entry fits.
OTHERWISE = "allow"
BITS_SET = 4
#: Most 64-bit blocks of the filter (8 MB). A longer list lets more URLs through to the exact join.
MOST_BLOCKS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> Column:
    """The bits of an entry within its block, from hashes of their own."""
    mask = F.lit(0).cast("bigint")
    for n in range(BITS_SET):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(key, F.lit(n)), F.lit(64)).cast("int")))
    return mask


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The blocks of a filter over ``entries`` (entry), about 16 bits for each up to the size limit."""
    wanted = max(1, entries.count() // 4)
    n = min(MOST_BLOCKS, 1 << (wanted - 1).bit_length())
    filled = entries.groupBy(F.pmod(F.xxhash64("entry"), F.lit(n)).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("bits"))
    blocks = np.zeros(n, np.int64)
    for row in filled.toLocalIterator():
        blocks[row["block"]] = row["bits"]
    return blocks


def judge_urls(pages: DataFrame, entries: DataFrame, otherwise: str = OTHERWISE, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits its URL (host and path start, or null), verdict.

    ``entries`` (host, path, verdict) may be long. The longest entry that fits wins; of equal entries with
    different verdicts, ``block`` wins. URLs without ``://``, and null ones, have neither host nor path.
    """
    listed = entries.where("host is not null and path is not null").groupBy(F.concat("host", "path").alias("entry")).agg(F.max("verdict").alias("verdict"))
    blocks = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed))
    lengths = [r[0] for r in entries.where("path is not null").select(F.length("path")).distinct().collect()]

    @F.pandas_udf("boolean")
    def may_be_listed(entry_hash: pd.Series, bits: pd.Series) -> pd.Series:
        wanted = bits.to_numpy()
        return pd.Series(blocks.value[entry_hash.to_numpy() % len(blocks.value)] & wanted == wanted)

    judged = pages.select(F.col(f"`{id_col}`").alias("page_id"), host_of(F.col(f"`{url_col}`")).alias("host"), path_of(F.col(f"`{url_col}`")).alias("path"))
    urls = judged.select("host", "path").distinct()
    labels = F.split("host", "\\.")
    endings = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>")
    tried = urls.select("host", "path", F.explode(endings).alias("ending"), F.array_compact(starts).alias("starts"))
    tried = tried.select("host", "path", F.explode("starts").alias("start"), "ending").select("host", "path", F.concat("ending", "start").alias("entry"))
    possible = tried.where(may_be_listed(F.xxhash64("entry"), _bits(F.col("entry"))))
    best = possible.join(listed, "entry").groupBy("host", "path").agg(F.max(F.struct(F.length("entry").alias("n"), "entry", "verdict")).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The standing rules' verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
