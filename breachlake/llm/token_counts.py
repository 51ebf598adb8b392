"""Exact token counts of texts at every prefix, by dynamic programming.

In byte-pair encoding, the tokens before the last one are the encoding of the shorter prefix that they
cover. So the last token of every prefix is enough: a token that ends a prefix is right if it stays apart
from the last token of what lies before it, and the count is one more than there. A text's truncation
points and budgets can then be read off its counts without encoding it again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breachlake.llm.byte_bpe import Memory, tokenizer_file
from breachlake.llm.merges import NEVER, SHORT, MergeTable
from breachlake.llm.tasks import per_document

#: The published split pattern of this tokenizer, applied to lower-cased text.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Outside these ranges, normalisation may do more than lower-casing letter by letter.
UNUSUAL = re.compile(r"[^\t-\r -~À-ÖØ-öø-įĲ-ž]")

WHITE = re.compile(r"[\t-\r ]+")


class PrefixCounter:
    """Token counts of words, texts and all their prefixes for a vocabulary with an end-of-word mark."""

    def __init__(self, tokenizer_json: str):
        self.table = MergeTable(tokenizer_json)
        self.normalizer = Tokenizer.from_str(tokenizer_json).normalizer
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.table.special)) + ")")
        spelled = self.table.token_bytes()
        ends = {i for t, i in self.table.vocab.items() if t.endswith(self.table.suffix)}
        usable = {*self.table.halves, *self.table.byte_ids, *self.table.last_ids}
        self.inner = {spelled[i]: i for i in usable - ends}
        self.final = {spelled[i]: i for i in usable & ends}
        self.longest = max(map(len, spelled))
        self.right_edge = Memory(lambda token: self._edge(token, 1))
        self.left_edge = Memory(lambda token: self._edge(token, 0))
        self.apart = Memory(self._apart)
        self.prefixes = Memory(lambda text: self._ending(text, self.inner.get))
        self.counts = Memory(self.word_count)
        self.pieces = Memory(lambda piece: sum(self.counts[w] for w in WORDS.findall(piece)))

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stand at one edge of ``token`` while it is built, with the rank at which each is merged."""
        edge = [(token, NEVER)]
        while token in self.table.halves:
            halves = self.table.halves[token]
            rank = self.table.rank_of[halves[0] << 17 | halves[1]]
            token = halves[side]
            edge.append((token, rank))
        return edge[::-1]

    def _apart(self, pair: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded: no parts that meet merge before they vanish."""
        left, right = self.right_edge[pair >> 17], self.left_edge[pair & 0x1FFFF]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            rank = self.table.rank_of.get(a << 17 | b, NEVER)
            if rank < a_until and rank <= b_until and rank < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def word_counts(self, word: str) -> list[int]:
        """Token counts of the word's prefixes of 1, 2, ... characters, each taken as a word of its own."""
        text = word.encode()
        last, count = self._inner_prefixes(text)
        return [self._last_token(text, end, self.final, last, count)[1] for end in accumulate(len(c.encode()) for c in word)]

    def word_count(self, word: str) -> int:
        """Tokens of one word: the last entry of :meth:`word_counts`, from only those prefixes that matter to it."""
        text = word.encode()
        if len(text) > SHORT:
            return self._last_token(text, len(text), self.final, *self._inner_prefixes(text[:-1]))[1]
        return self._ending(text, self.final.get) & 0xFF

    def _ending(self, text: bytes, tokens: Callable[[bytes], int | None]) -> int:
        """The last token (upper bits) and the token count (lowest byte) of a short text; prefixes are remembered."""
        token = tokens(text)
        if token is not None:
            return token << 8 | 1
        for start in range(1, len(text)):
            token = tokens(text[start:])
            if token is not None:
                before = self.prefixes[text[:start]]
                if self.apart[before >> 8 << 17 | token]:
                    return token << 8 | (before & 0xFF) + 1
        raise ValueError("the vocabulary lacks a byte")

    def _inner_prefixes(self, text: bytes) -> tuple[list[int], list[int]]:
        """The last token and the token count of every prefix, for text that goes on after it."""
        last, count, tokens, apart, longest = [0], [0], self.inner.get, self.apart, self.longest
        for end in range(1, len(text) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = tokens(text[start:end])
                if token is not None and (not start or apart[last[start] << 17 | token]):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return last, count

    def _last_token(self, text: bytes, end: int, tokens: dict[bytes, int], last: list[int], count: list[int]) -> tuple[int, int]:
        for start in range(max(0, end - self.longest), end):
            token = tokens.get(text[start:end])
            if token is not None and (not start or self.apart[last[start] << 17 | token]):
                return token, count[start] + 1
        raise ValueError("the vocabulary lacks a byte")

    def normalize(self, text: str) -> str:
        if UNUSUAL.search(text):
            return self.normalizer.normalize_str(text)
        return WHITE.sub(" ", text.lower())

    def text_count(self, text: str) -> int:
        """Tokens of a whole text. The strings of special tokens count as one token each."""
        for memory in (self.apart, self.prefixes, self.counts, self.pieces):
            memory.trim()
        if "<|" in text and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) // 2 + sum(self.text_count(p) for p in parts[::2])
        return sum(map(self.pieces.__getitem__, self.normalize(text).split(" ")))

    def text_prefix_counts(self, text: str) -> np.ndarray:
        """Token counts of the prefixes of 0, 1, 2, ... characters of the normalised text, without special tokens."""
        text = self.normalize(text)
        counts, total, done = np.zeros(len(text) + 1, np.int32), 0, 0
        for found in WORDS.finditer(text):
            counts[done : found.start() + 1] = total
            inside = self.word_counts(found[0])
            counts[found.start() + 1 : found.end() + 1] = np.add(inside, total)
            total, done = total + inside[-1], found.end() + 1
        counts[done:] = total
        return counts


_counters: dict[int, PrefixCounter] = {}


def counter(tokenizer_json: str) -> PrefixCounter:
    """The counter of this worker; it outlives a task, and with it the remembered words."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(tokenizer_json)
    return _counters[key]


def prefix_counts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, normalized, counts) per document: the normalised text and its token count at every prefix.

    ``counts[n]`` belongs to the first n characters. A null text counts as empty: one count, zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(texts: list[str | None]) -> dict:
        own = counter(shared.value)
        return {"normalized": [own.normalize(t or "") for t in texts], "counts": pa.array([own.text_prefix_counts(t or "") for t in texts], pa.list_(pa.int32()))}

    return per_document(docs, id_col, text_col, work, "normalized string, counts array<int>")


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from :func:`prefix_counts`."""
    return F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i)))


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, and whether that is over ``limit``.

    A null text counts as empty. Repeated rows stay repeated; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(texts: list[str | None]) -> dict:
        own = counter(shared.value)
        texts = [t or "" for t in texts]
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [own.text_count(t) for t in texts]}

    return per_document(docs, id_col, text_col, work, "n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document with the 49k word vocabulary, against a context of 2048 tokens."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), limit=2048)
