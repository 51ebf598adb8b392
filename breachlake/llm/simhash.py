"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of candidates.

A fingerprint is a ring of eight 8-bit segments. If two fingerprints differ in at most three bits, some
segment starts a chain in which the differences summed over its first n segments never exceed n * 3 / 8: none
in the first two segments, and at most one bit in the first five. So all such pairs agree on the first two
and on two of the next three segments of some chain. These 32 bits are the keys under which candidates meet,
before the full bit distance is checked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from breachlake.llm.components import components
from breachlake.llm.staging import staged
from breachlake.llm.tasks import map_texts

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEGMENTS, MAX_BITS = 8, 3
#: Fingerprints under one key that one task compares; a larger group is dealt out to several tasks.
GROUP = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 if it has no words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(r), 42) for r in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, keep: list[str], shingle: int = 3, text_col: str = "text") -> DataFrame:
    """Rows (row, print): the columns ``keep`` of ``docs`` as a struct, and the fingerprint as a signed integer."""

    def work(texts: list[str | None]) -> dict:
        return {"print": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, text_col, keep, work, "print bigint")


def _chain_keys(print_: Column) -> Column:
    """The keys of all chains, each made of the chain's start, the segment it may differ in, and 32 agreed bits."""
    keys = []
    for start in range(SEGMENTS):
        turned = F.shiftleft(print_, 8 * start).bitwiseOR(F.shiftrightunsigned(print_, 64 - 8 * start)) if start else print_
        segment = lambda n, ring=turned: F.shiftrightunsigned(ring, 56 - 8 * n).bitwiseAND(F.lit(255))
        for loose in (2, 3, 4):
            agreed = [n for n in range(5) if n != loose]
            key = F.lit((start * 3 + loose - 2) << 32).cast("bigint")
            for place, n in enumerate(agreed):
                key = key.bitwiseOR(F.shiftleft(segment(n), 24 - 8 * place))
            keys.append(key)
    return F.array(*keys)


def link_group(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a group that are at most MAX_BITS apart, directly or through others.

    Whatever has been reached is not compared again, so a dense group costs few comparisons and gives one
    link for each member, not all pairs.
    """
    rest, links = np.unique(prints).view(np.uint64), []  # bits of signed numbers are counted without their sign
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count(rest ^ one) <= MAX_BITS
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(int(one.view(np.int64)), f) for f in found.view(np.int64).tolist()]
                waiting += list(found)
    return links


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between different fingerprints of ``prints`` (print), enough to give the right components."""
    keyed = prints.select("print", F.explode(_chain_keys(F.col("print"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("low"), F.max("print").alias("high")).where("n > 1")
    sizes = staged(sizes)
    pairs = sizes.where("n = 2").select(F.col("low").alias("a"), F.col("high").alias("b")).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)

    parts = F.ceil(F.col("n") / (GROUP // 2)).cast("int")
    part = F.pmod(F.xxhash64("print"), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other).alias("x"), F.greatest(part, other).alias("y")))
    larger = keyed.join(sizes.where("n > 2").select("key", "n"), "key").select("key", "print", F.explode(meets).alias("meet"))
    groups = larger.groupBy("key", "meet").agg(F.collect_list("print").alias("prints"))

    def link(batches):
        for batch in batches:
            links = [pair for prints in batch["prints"] for pair in link_group(np.asarray(prints, np.int64))]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return pairs.union(groups.select("prints").mapInPandas(link, "a bigint, b bigint")).distinct()


def print_groups(printed: DataFrame, id_col: str) -> DataFrame:
    """For each fingerprint of ``printed`` (row, print): its group ``root``, and the smallest id in the group."""
    firsts = staged(printed.groupBy("print").agg(F.min(f"row.`{id_col}`").alias("first")))
    roots = staged(components(near_links(firsts.select("print"))).withColumnRenamed("node", "print"))
    linked = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    return linked.join(ids, "root").select("print", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    The component holds all documents that chains of links reach, a link being at most three differing bits;
    its id is the smallest doc_id in it. Texts without words, and null texts, have fingerprint zero and are
    linked like any others. Rows without an id get a component, but never name one.
    """
    printed = staged(with_fingerprints(docs, [id_col], shingle, text_col))
    grouped = printed.join(print_groups(printed, id_col), "print")
    return grouped.select(F.col(f"row.`{id_col}`").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns: one with the smallest id.

    Rows are told apart by a written key, so repeated rows of one id are near duplicates like any others. A row
    without an id stays only if its group has no other.
    """
    keyed = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("key")))
    texts = keyed.select("key", F.col(f"row.`{id_col}`").alias("id"), F.col(f"row.`{text_col}`").alias("text"))
    printed = staged(with_fingerprints(texts, ["key", "id"], shingle))
    grouped = printed.join(print_groups(printed, "id").select("print", "root"), "print")
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("row.id").isNull().alias("no_id"), "row.id", "row.key")).alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by 3-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
