"""Removal of byte strings that an earlier document already has, by blockwise suffix sorting.

The suffixes of all documents are sorted one bucket at a time, by their first ``LENGTH`` bytes, which is all that
decides a repeat. To bound what has to be sorted, a difference cover is sampled first: of every ``PERIOD``
positions, those in ``COVER``. Any two places in two texts are the same number of steps, fewer than ``PERIOD``,
away from a sampled place each. So two equal strings of ``LENGTH`` bytes always hold an equal pair of samples, and
only suffixes near a sample that occurs elsewhere can be tied that long; all others are settled by the sample.

Documents are dealt into chunks by ranges of their id. A chunk sends each bucket only its different keys, packed,
and gets back one bit for each. So neither a hot passage nor a group of copies can fill a bucket, and texts are
shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.llm.tasks import bound_batches, release

LENGTH = 50
#: A perfect difference set: every difference modulo 21 occurs between two of its members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
SAMPLE = LENGTH - PERIOD + 1
#: Text bytes in a chunk, which one task holds at once.
CHUNK_BYTES = 5 << 20
PIECE_BYTES = 1 << 19
#: Bits of a sample's key within its bucket; there are about as many buckets as chunks.
BUCKET_BITS = 30
SAMPLES, SUFFIXES = 0, 1
_SEEDS = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position of ``data``, built by doubling."""
    hashes, width = _SEEDS[data], 1
    while width <= length:
        step = width if 2 * width <= length else length - width
        if step:
            hashes = hashes[:-step] * _MIX + hashes[step:] if len(hashes) > step else hashes[:0]
            hashes ^= hashes >> np.uint64(31)
            hashes *= _MIX
            hashes ^= hashes >> np.uint64(29)
        if width + step == length:
            return hashes
        width += step
    return hashes


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences."""
    planes = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


class Sorted:
    """Keys in order: equal ones form groups, numbered from 0."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        ordered = keys[self.order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.firsts = np.flatnonzero(new)
        self.keys = ordered[self.firsts]
        self.group = np.cumsum(new) - 1

    def spread(self, of_group: np.ndarray) -> np.ndarray:
        """A value of each group, given to all its members in the order of the original keys."""
        out = np.empty(len(self.order), of_group.dtype)
        out[self.order] = of_group[self.group]
        return out


def different(keys: np.ndarray) -> np.ndarray:
    """The different keys in order."""
    ordered = np.sort(keys)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


class Chunk:
    """The texts of a range of ids, one after the other, in the order of their ids."""

    def __init__(self, rows: pa.Table, copies: set[tuple[int, bytes]] = frozenset()):
        self.rows = rows.sort_by("doc_id")
        self.ids = self.rows["doc_id"].to_numpy(zero_copy_only=False)
        sizes = self.rows["n_bytes"].to_numpy()
        self.texts = [pa.decompress(t, n, "zstd", asbytes=True) if n else b"" for t, n in zip(self.rows["packed"].to_pylist(), sizes.tolist())]
        copied_ids = np.array([i for i, _ in copies], np.int64)
        self.copied = np.isin(self.ids, copied_ids) & (sizes >= LENGTH)
        for i in np.flatnonzero(self.copied).tolist():  # another text under the same id is no copy
            self.copied[i] = (int(self.ids[i]), hashlib.sha256(self.texts[i]).digest()) in copies
        #: Rows to compare; those without an id neither lose text nor cost others any.
        self.compared = np.flatnonzero(~self.copied & (sizes >= LENGTH) & ~pd.isna(self.ids))
        self.data = np.frombuffer(b"".join([self.texts[i] for i in self.compared]), np.uint8)
        self.ends = np.cumsum(sizes[self.compared])
        self.starts = self.ends - sizes[self.compared]
        #: Equal for repeated rows of one document.
        self.rank = np.unique(self.ids[self.compared], return_inverse=True)[1]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def fits(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Those positions from which ``length`` bytes stay within a document."""
        return positions[positions + length <= self.ends[self.document(positions)]]

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the strings at sorted positions, a piece of the chunk at a time."""
        out = np.empty(len(positions), np.uint64)
        for start in range(0, len(self.data), PIECE_BYTES):
            first, last = np.searchsorted(positions, (start, start + PIECE_BYTES))
            if first < last:
                out[first:last] = string_hashes(self.data[start : start + PIECE_BYTES + length - 1], length)[positions[first:last] - start]
        return out

    def samples(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the difference cover, counted from each document's start, and their short keys."""
        covered = np.add.outer(np.arange(0, len(self.data) + PERIOD, PERIOD), COVER).ravel()
        places = np.concatenate([np.zeros(0, np.int64), *(s + covered[: np.searchsorted(covered, e - s - SAMPLE, side="right")] for s, e in zip(self.starts, self.ends))])
        return places, self.hashes(places, SAMPLE) >> np.uint64(64 - bits)

    def near(self, samples: np.ndarray) -> np.ndarray:
        """Starts of all strings of LENGTH bytes that hold one of these samples."""
        reach = LENGTH - SAMPLE
        edges = np.zeros(len(self.data) + reach + 1, np.int8)
        edges[samples] += 1
        edges[samples + reach + 1] -= 1
        return self.fits(np.flatnonzero(np.cumsum(edges, dtype=np.int8)[reach:-1]), LENGTH)


def _keys_table(chunk: int, keys: np.ndarray, shift: int) -> pa.Table:
    """One row for each bucket in which a chunk has keys; the bucket is their leading bits."""
    buckets = (keys >> np.uint64(shift)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(buckets, prepend=-1))
    parts = np.split(keys, firsts[1:]) if len(keys) else []
    return pa.table({
        "chunk": pa.array([chunk] * len(parts), pa.int32()), "bucket": pa.array(buckets[firsts], pa.int64()),
        "n": pa.array([len(p) for p in parts], pa.int32()), "keys": pa.array([pack(p) for p in parts], pa.binary())})


KEYS = "chunk int, bucket bigint, n int, keys binary"
REPLY = "chunk int, kind int, bucket bigint, n int, bits binary, copy_id bigint, copy_digest binary"


def _answer(kind: int):
    """For a bucket's keys: whether another chunk (samples) or an earlier one (suffixes) has each of them too."""

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        sizes = rows["n"].to_numpy()
        keys = np.concatenate([unpack(k, n) for k, n in zip(rows["keys"].to_pylist(), sizes.tolist())])
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        same = np.concatenate([[False], ordered[1:] == ordered[:-1]])
        if kind == SAMPLES:
            same[:-1] |= same[1:]
        found = np.empty(len(keys), bool)
        found[order] = same
        bits = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum(sizes)[:-1])]
        n = len(rows)
        return pa.table({
            "chunk": rows["chunk"], "kind": pa.array([kind] * n, pa.int32()), "bucket": rows["bucket"], "n": rows["n"],
            "bits": pa.array(bits, pa.binary()), "copy_id": pa.nulls(n, pa.int64()), "copy_digest": pa.nulls(n, pa.binary())})

    return answer


def _bits(replies: pa.Table, kind: int) -> np.ndarray:
    own = replies.filter(pa.compute.equal(replies["kind"], kind)).sort_by("bucket")
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(own["bits"].to_pylist(), own["n"].to_pylist()))])


def _open(rows: pa.Table, replies: pa.Table, bits: int) -> tuple[Chunk, np.ndarray, np.ndarray]:
    """The chunk without copies; its samples that other chunks have, and those that two of its own documents have."""
    whole = Chunk(rows)
    places, keys = whole.samples(bits)
    ordered = Sorted(keys)
    shared = ordered.spread(_bits(replies, SAMPLES))
    twice = ordered.spread(np.diff(ordered.firsts, append=len(keys)) > 1)
    named = replies.filter(pa.compute.is_valid(replies["copy_id"]))
    copies = set(zip(named["copy_id"].to_pylist(), named["copy_digest"].to_pylist()))
    chunk = Chunk(rows, copies) if copies else whole
    if copies:
        kept = np.isin(whole.compared, chunk.compared)
        document = whole.document(places)
        moved = np.cumsum(np.where(kept, 0, whole.ends - whole.starts))
        stays = kept[document]
        places, shared, twice = (places - moved[document])[stays], shared[stays], twice[stays]
    return chunk, places[shared], places[twice]


def repeated_starts(chunk: Chunk, elsewhere: np.ndarray, within: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Starts of the chunk's strings of LENGTH bytes that also start in a document with a smaller id."""
    places = chunk.near(elsewhere)
    found = places[Sorted(chunk.hashes(places, LENGTH)).spread(earlier)]
    places = chunk.near(within)
    if not len(places):
        return found
    ordered, documents = Sorted(chunk.hashes(places, LENGTH)), chunk.rank[chunk.document(places)]
    least = ordered.spread(np.minimum.reduceat(documents[ordered.order], ordered.firsts))
    return np.concatenate([found, places[documents > least]])


def _cut(chunk: Chunk, starts: np.ndarray) -> dict[str, list]:
    """What is left of each row's text, and how much was removed in how many runs."""
    edges = np.zeros(len(chunk.data) + 1, np.int8)
    edges[starts] = 1  # a start may be named twice
    edges[np.flatnonzero(edges) + LENGTH] -= 1
    gone = np.cumsum(edges[:-1], dtype=np.int8) > 0
    out: dict[str, list] = {"kept": list(chunk.texts), "n_removed": [0] * len(chunk.texts), "n_spans": [0] * len(chunk.texts)}
    for i in np.flatnonzero(chunk.copied).tolist():
        out["kept"][i], out["n_removed"][i], out["n_spans"][i] = b"", len(chunk.texts[i]), 1
    for i, start, end in zip(chunk.compared.tolist(), chunk.starts.tolist(), chunk.ends.tolist()):
        own = gone[start:end]
        if removed := int(np.count_nonzero(own)):
            out["kept"][i] = chunk.data[start:end][~own].tobytes()
            out["n_removed"][i], out["n_spans"][i] = removed, int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1]))
    return out


def _chunk_limits(named: DataFrame) -> list[int]:
    """The last id of every chunk but the last one. Only a single document can make a chunk exceed CHUNK_BYTES."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, lasts, start = np.cumsum(batch["n"].to_numpy()), [], 0
            while start < len(total):
                before = total[start - 1] if start else 0
                start = max(start + 1, int(np.searchsorted(total, before + CHUNK_BYTES // 16, side="right")))
                lasts.append(start - 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(lasts, pa.int64())), pa.array(np.diff(total[lasts], prepend=0), pa.int64())], ["last", "n"])

    sizes = named.where("doc_id is not null").groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("n"))
    ranges = sizes.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pieces, "last bigint, n bigint")
    limits, held, before = [], 0, None
    for last, n in sorted(map(tuple, ranges.collect())):
        if before is not None and held + n > CHUNK_BYTES:
            limits.append(before)
            held = 0
        held, before = held + n, last
    return limits


def _deal(docs: DataFrame, id_col: str, text_col: str, keep: list[str]) -> tuple[DataFrame, DataFrame, int]:
    """Rows with their texts packed and a chunk each, the ids and digests of whole copies, and the number of bits in sample keys."""
    named = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in keep] or [F.lit(0)]).alias("row"))
    limits = np.array(_chunk_limits(named), np.int64)
    without_id = named.where("doc_id is null").agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges, n_others = len(limits) + 1, without_id // CHUNK_BYTES + 1

    @F.pandas_udf("int")
    def chunk_of(ids: pd.Series, texts: pd.Series) -> pd.Series:
        ranged = np.searchsorted(limits, ids.fillna(0).to_numpy(np.int64), side="left")
        return pd.Series(np.where(ids.isna(), n_ranges + texts % n_others, ranged).astype(np.int32))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: pa.compress(t.encode(), "zstd", asbytes=True))

    chunk = chunk_of(F.col("doc_id"), F.crc32("text"))
    texts = named.select(chunk.alias("chunk"), "doc_id", F.octet_length("text").alias("n_bytes"), packed("text").alias("packed"), "row")
    whole = named.where(F.octet_length("text") >= LENGTH).select("doc_id", F.crc32("text").alias("crc"), F.sha2("text", 256).alias("digest"))
    firsts = whole.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = whole.join(firsts, "digest").where("doc_id > first").select(chunk_of("doc_id", "crc").alias("chunk"), F.col("doc_id").alias("copy_id"), F.unhex("digest").alias("copy_digest")).distinct()
    return texts, copies, BUCKET_BITS + n_ranges.bit_length()


def _remove(docs: DataFrame, id_col: str, text_col: str, keep: list[str], finish, made: T.StructType) -> DataFrame:
    """Find all repeats and let ``finish`` make each chunk's result from its rows and what is left of them."""
    bound_batches(docs.sparkSession)
    texts, copies, bits = _deal(docs, id_col, text_col, keep)
    by_chunk = texts.groupBy("chunk")

    def sample_keys(rows: pa.Table) -> pa.Table:
        release()
        return _keys_table(rows["chunk"][0].as_py(), different(Chunk(rows).samples(bits)[1]), BUCKET_BITS)

    def suffix_keys(rows: pa.Table, replies: pa.Table) -> pa.Table:
        release()
        if not len(rows):
            return _keys_table(0, np.zeros(0, np.uint64), 0)
        chunk, elsewhere, _ = _open(rows, replies, bits)
        return _keys_table(rows["chunk"][0].as_py(), different(chunk.hashes(chunk.near(elsewhere), LENGTH)), 64 + BUCKET_BITS - bits)

    def result(rows: pa.Table, replies: pa.Table) -> pa.Table:
        release()
        chunk, elsewhere, within = _open(rows, replies, bits)
        return finish(chunk.rows, _cut(chunk, repeated_starts(chunk, elsewhere, within, _bits(replies, SUFFIXES))))

    samples = by_chunk.applyInArrow(sample_keys, KEYS).groupBy("bucket").applyInArrow(_answer(SAMPLES), REPLY)
    known = samples.unionByName(copies, allowMissingColumns=True)
    suffixes = by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(suffix_keys, KEYS).groupBy("bucket").applyInArrow(_answer(SUFFIXES), REPLY)
    return by_chunk.cogroup(known.unionByName(suffixes).groupBy("chunk")).applyInArrow(result, made)


def repeats_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Removed is every byte inside a string of 50 bytes that also starts in a document with a smaller id, judged on
    the texts as given. Texts are compared as UTF-8; null ones count as empty. Repeated rows of one id don't count
    as repeats of each other, and rows without an id neither lose text nor cost others any.
    """
    made = T.StructType.fromDDL("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")

    def finish(rows: pa.Table, cut: dict[str, list]) -> pa.Table:
        digests = [hashlib.sha256(k).hexdigest() for k in cut["kept"]]
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": rows["n_bytes"].cast(pa.int64()), "n_removed": pa.array(cut["n_removed"], pa.int64()),
                         "n_spans": pa.array(cut["n_spans"], pa.int64()), "kept_sha256": pa.array(digests, pa.string())})

    return _remove(docs, id_col, text_col, [], finish, made)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the same columns, their texts cut as :func:`repeats_by_document` describes.

    Characters of which only some bytes are left go as well. Rows whose whole text was a repeat are dropped.
    """
    others = [c for c in docs.columns if c != text_col]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")).schema["row"]
    made = T.StructType([row, T.StructField("kept", T.StringType()), T.StructField("n_removed", T.LongType())])

    def finish(rows: pa.Table, cut: dict[str, list]) -> pa.Table:
        return pa.table({"row": rows["row"], "kept": pa.array([k.decode("utf-8", "ignore") for k in cut["kept"]], pa.string()), "n_removed": pa.array(cut["n_removed"], pa.int64())})

    cut = _remove(docs, id_col, text_col, others, finish, made).where("n_removed = 0 or kept != ''")
    return cut.select(*[F.col("kept").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return repeats_by_document(spark.read.parquet(f"{sf_dir}/documents.parquet"))
