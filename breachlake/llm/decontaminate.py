"""Documents that repeat passages of benchmark items, found by Wu-Manber multi-pattern search.

Every window of consecutive item words is a test string. A table tells for each block of bytes how far the
search may skip ahead, since no test string has that block any nearer; where it may not skip, the block's
bucket names the test strings that end their common length with it, and these are compared directly.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm.tasks import map_texts, per_document

#: Lower-cases A-Z; of ASCII, only letters and digits belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes of item texts whose tables are held at once. More items are searched for in further blocks.
BLOCK_BYTES = 8 << 20
CONTAMINATION = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def spaced(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class Search:
    """Tables for test strings of similar length; ``common`` is the length of the shortest."""

    def __init__(self, patterns: list[bytes]):
        self.common = min(map(len, patterns))
        self.block = min(8, max(1, self.common // 3))
        self.skip = self.common - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.bucket: dict[bytes, dict[bytes, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for pattern in patterns:
            for end in range(self.block, self.common + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.skip), self.common - end)
            self.bucket[pattern[self.common - self.block : self.common]][pattern[: self.common]].append(pattern)
        self.bucket = {block: dict(starts) for block, starts in self.bucket.items()}

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence: where it starts, and the test string."""
        common, width, shift, skip, end = self.common, self.block, self.shift.get, self.skip, self.common
        while end <= len(text):
            block = text[end - width : end]
            if ahead := shift(block, skip):
                end += ahead
                continue
            for pattern in self.bucket[block].get(text[end - common : end], ()):
                if text.startswith(pattern, end - common):
                    yield end - common, pattern
            end += 1


class Windows:
    """The windows of a block of items, with the items that each belongs to."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                self.items[spaced(words[start : start + window])].add(item)
        self.items = dict(self.items)
        by_length = defaultdict(list)  # short test strings would spoil the long ones' skips
        for pattern in self.items:
            by_length[min(len(pattern).bit_length(), 6)].append(pattern)
        self.searches = [Search(p) for p in by_length.values()]


def judge(text: str | None, blocks: list[Windows]) -> tuple[int, int, int, str, bool]:
    words = words_of(text)
    line, items, edge = spaced(words), set(), None
    for block in blocks:
        for start, pattern in (found for search in block.searches for found in search.find(line)):
            if edge is None:
                spaces, edge = np.flatnonzero(np.frombuffer(line, np.uint8) == 32), np.zeros(len(words) + 1, np.int64)
            first = np.searchsorted(spaces, start)
            edge[first] += 1
            edge[first + pattern.count(b" ") - 1] -= 1
            items |= block.items[pattern]
    hit = 0 if edge is None else int(np.count_nonzero(np.cumsum(edge)))
    return len(words), hit, len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), hit > 0 and 20 * hit >= len(words)


def _judge_batches(items: DataFrame, item_col: str, text_col: str, window: int):
    """The function that judges a batch of texts. Items pass through the driver one block at a time."""
    spark, blocks, held, size = items.sparkSession, [], [], 0

    def ship() -> None:
        blocks.append(spark.sparkContext.broadcast(Windows(held, window)))
        held.clear()

    for item, text in items.select(F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("")), F.col(f"`{text_col}`")).toLocalIterator():
        held.append((item, text))
        size += len(text or "")
        if size > BLOCK_BYTES:
            ship()
            size = 0
    if held:
        ship()

    def work(texts: list[str | None]) -> dict:
        judged = list(zip(*[judge(t, [b.value for b in blocks]) for t in texts]))
        return dict(zip(["n_words", "n_hit", "n_items", "items_sha256", "contaminated"], map(list, judged)))

    return work


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """How much of each document stands in benchmark items.

    A document word is hit if it lies inside an occurrence of ``window`` consecutive words of one item; an item
    with fewer words is one window. A document is contaminated if at least one word in 20 is hit. Null texts have
    no words; with no items, nothing is hit. Items without an id share the empty id.
    """
    return per_document(docs, id_col, text_col, _judge_batches(items, item_col, "text", window), CONTAMINATION)


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    judged = map_texts(docs, text_col, docs.columns, _judge_batches(items, item_col, "text", window), CONTAMINATION)
    return judged.where(~F.col("contaminated")).select("row.*")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document against the benchmark, by windows of 13 words."""
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
