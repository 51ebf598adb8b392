"""Removal of word windows that occur anywhere else, counted exactly behind a count-min sketch.

Neighbouring windows are handled as runs. Of the short word sequences inside a window, the one with the lowest hash is its
anchor, and a run is made of all neighbouring windows with one anchor. Copies of a window have the same anchor in the same
place. So how often an anchor occurs is never less than how often each of its windows does.

The first pass counts anchors in a count-min sketch. Every task sketches its own rows, and the sketches are merged counter
by counter; only counters in use are stored, so the sketch can be as wide as the corpus needs. The second pass groups
only windows whose anchor the sketch takes for repeated: first whole runs by their text, then the single windows of
runs that differ. No group is ever gathered: counts are taken before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

from breachlake.llm.staging import staged, staged_alone
from breachlake.llm.tasks import per_document

#: Most windows in a run, one bit each.
MOST = 28
#: Rows of the sketch, and counters in each row for every anchor counted.
DEPTH, LOAD = 2, 4
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PIECE = 1 << 17

RUNS = "text binary, start int, size int, anchor bigint, run binary"
WINDOWS = "id bigint, times bigint, place int, window binary"


def digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


class Words:
    """The words of a text, joined by one space each."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        space = SPACE[data]
        before = np.concatenate([[True], space[:-1]])
        self.starts = np.flatnonzero(~space & before[: len(data)])
        ends = np.flatnonzero(space & ~before[: len(data)])
        sizes = np.append(ends, len(data))[: len(self.starts)] - self.starts
        self.text = np.where(space, 32, data)[~space | ~before[: len(data)]].astype(np.uint8).tobytes()
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def __len__(self) -> int:
        return len(self.starts)

    def each(self, first: np.ndarray, size: int | np.ndarray, work: Callable[[bytes], object]) -> Iterator:
        """``work`` on the text of ``size`` words from each word of ``first``."""
        for at in range(0, len(first), PIECE):
            part = first[at : at + PIECE]
            last = part + (size if np.isscalar(size) else size[at : at + PIECE]) - 1
            for start, end in zip(self.starts[part].tolist(), self.ends[last].tolist()):
                yield work(self.text[start:end])

    def runs(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and anchor hash of every run."""
        n = len(self) - window + 1
        if n < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        reach = min(MOST, window)
        short = window - reach + 1
        hashes = np.fromiter(self.each(np.arange(n + reach - 1), short, xxh3_64_intdigest), np.uint64, n + reach - 1)
        lowest, width = np.arange(len(hashes)), 1
        while width < reach:  # the place of the lowest hash, the leftmost in a tie, among ever more sequences
            step = min(width, reach - width)
            left, right = lowest[:-step], lowest[step:]
            lowest = np.where(hashes[right] < hashes[left], right, left)
            width += step
        first = np.flatnonzero(np.diff(lowest, prepend=-1))
        return first, np.diff(first, append=n), hashes[lowest[first]].view(np.int64)

    def without(self, windows: np.ndarray, window: int) -> tuple[int, bytes]:
        """How many words the windows cover, and the text of all others."""
        edges = np.zeros(len(self) + 1, np.int64)
        np.add.at(edges, windows, 1)
        np.add.at(edges, windows + window, -1)
        gone = np.cumsum(edges[:-1]) > 0
        kept = np.repeat(~gone, self.ends - self.starts + 1)[: len(self.text)]
        return int(gone.sum()), np.frombuffer(self.text, np.uint8)[: len(kept)][kept].tobytes().rstrip(b" ")


def _rows(rows: DataFrame, work: Callable[[dict], dict[str, list]], made: str) -> DataFrame:
    """The rows of the schema ``made`` that ``work`` makes of each row, column by column."""
    schema = to_arrow_schema(T.StructType.fromDDL(made))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list] = {name: [] for name in schema.names}
        for batch in batches:
            for i in range(batch.num_rows):
                out = work({name: batch[name][i].as_py() for name in batch.schema.names})
                for name, column in columns.items():
                    column.extend(out[name])
                if len(columns[schema.names[0]]) >= PIECE:
                    yield pa.RecordBatch.from_pydict(columns, schema)
                    columns = {name: [] for name in schema.names}
        yield pa.RecordBatch.from_pydict(columns, schema)

    return rows.mapInArrow(run, made)


def packed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (doc_id, text, packed): the text's digest, and the text compressed for the shuffles ahead."""

    def work(texts: list[str | None]) -> dict:
        data = [(t or "").encode() for t in texts]
        return {"text": [digest(d) for d in data], "n_bytes": [len(d) for d in data], "packed": [pa.compress(d, "zstd", asbytes=True) if d else b"" for d in data]}

    return per_document(docs, id_col, text_col, work, "text binary, n_bytes bigint, packed binary")


def unpacked(row: dict) -> Words:
    return Words(pa.decompress(row["packed"], row["n_bytes"], "zstd", asbytes=True) if row["n_bytes"] else b"")


def maybe_repeated(runs: DataFrame) -> DataFrame:
    """Those ``runs`` whose anchor a count-min sketch of all anchors estimates to occur more than once."""
    width = LOAD * max(1, runs.select("anchor").count())
    counter = lambda row: F.pmod(F.xxhash64("anchor", F.lit(row)), F.lit(width)) * DEPTH + row
    sketch = runs.select(F.explode(F.array(*map(counter, range(DEPTH)))).alias("counter")).groupBy("counter").agg(F.count("*").alias("n"))
    high = staged(sketch.where("n > 1").select("counter"))
    for row in range(DEPTH):
        runs = runs.withColumn("counter", counter(row)).join(high, "counter", "left_semi").drop("counter")
    return runs


def repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Rows (text, start, bits): which of the windows from ``start`` on occur anywhere else; the lowest bit is the first."""

    def find(row: dict) -> dict:
        words = unpacked(row)
        first, size, anchor = words.runs(window)
        return {"text": [row["text"]] * len(first), "start": first.tolist(), "size": size.tolist(), "anchor": anchor.tolist(), "run": list(words.each(first, size + window - 1, digest))}

    def suspects() -> DataFrame:
        found = staged(_rows(texts.select("text", "n_bytes", "packed"), find, RUNS))
        return maybe_repeated(found).groupBy("text", "start", "size", "run").agg(F.count("*").alias("times"))

    runs = staged_alone(suspects)
    # Windows carry their run's number, which takes far less room in a shuffle than its digest.
    groups = runs.groupBy("run").agg(F.sum("times").alias("times"), F.min(F.struct("text", "start", "size")).alias("at"))
    different = staged(groups.withColumn("id", F.monotonically_increasing_id()))

    def split(row: dict) -> dict:
        words, out = unpacked(row), {"id": [], "times": [], "place": [], "window": []}
        for run in row["runs"]:
            out["id"] += [run["id"]] * run["size"]
            out["times"] += [run["times"]] * run["size"]
            out["place"] += range(run["size"])
            out["window"] += words.each(run["start"] + np.arange(run["size"]), window, digest)
        return out

    wanted = different.groupBy("at.text").agg(F.collect_list(F.struct("id", "times", "at.start", "at.size")).alias("runs"))
    once = texts.groupBy("text").agg(F.first("n_bytes").alias("n_bytes"), F.first("packed").alias("packed"))
    windows = staged(_rows(once.join(wanted, "text").select("n_bytes", "packed", "runs"), split, WINDOWS))
    repeated = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    parts = windows.where("times = 1").join(repeated, "window", "left_semi").groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits"))
    whole = different.where("times > 1").select("run", F.expr("shiftleft(1L, at.size) - 1").alias("bits"))
    return runs.join(whole.union(parts.join(different, "id").select("run", "bits")), "run").select("text", "start", "bits")


def without_repeated_windows(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_sha256.

    Words stand between white space and are compared as they are. Removed is every word inside ``window`` consecutive
    words of a document that also start at another place, in the same document or in any other row, repeated rows
    included. Windows are judged on the texts as given. Texts are compared by 128-bit digests. Null texts have no words.
    """
    texts = packed_texts(docs, id_col, text_col)
    found = staged_alone(lambda: repeated_runs(texts, window)).groupBy("text").agg(F.collect_list(F.struct("start", "bits")).alias("found"))

    def cut(row: dict) -> dict:
        words = unpacked(row)
        starts = [f["start"] + i for f in row["found"] or () for i in range(MOST) if f["bits"] >> i & 1]
        removed, kept = words.without(np.array(starts, np.int64), window)
        return {"row": [row["row"]], "n_words": [len(words)], "n_removed": [removed], "kept_sha256": [hashlib.sha256(kept).hexdigest()]}

    joined = texts.join(found, "text", "left").select(F.struct("doc_id").alias("row"), "n_bytes", "packed", "found")
    made = f"row {joined.schema['row'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_sha256 string"
    return _rows(joined, cut, made).select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def document_repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 35-word windows that occur elsewhere."""
    return without_repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
