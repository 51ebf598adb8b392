"""Byte-level BPE encoding and decoding of whole texts.

Each text is cut into words by the public split pattern. A short word is merged with a contiguous
rank array: part boundaries and the ranks of neighbouring parts lie side by side, the lowest rank is
found by scanning, its boundary is deleted and the ranks beside it are looked up again. Words repeat,
so every Python worker keeps the ids of those that it has seen.
"""

from __future__ import annotations

import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm.merges import MergeTable
from breachlake.llm.tasks import map_texts, per_document, remembered

#: The published split pattern of this tokenizer family.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Spaces beside other white space belong to one run, which must not be cut at each space.
SPACE_RUN = re.compile(r"\s\s")
#: Entries that a memory holds before it starts afresh.
REMEMBERED = 400_000
#: Bytes of words and ids that a bounded memory holds, and what Python needs besides for each entry.
HELD_BYTES, ENTRY_BYTES = 40 << 20, 180


class Codec:
    """Encodes texts to ids (little-endian 32-bit) and ids back to texts."""

    def __init__(self, tokenizer_json: str):
        self.table = MergeTable(tokenizer_json)
        self.bytes_of = self.table.token_bytes()
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.table.special)) + ")") if self.table.special else None
        self.words = BoundedMemory(self._word)
        self.after_space = BoundedMemory(lambda piece: self._split(" " + piece))

    def _word(self, word: str) -> bytes:
        ids = self.table.byte_ids
        return np.array(self.table.merge([ids[b] for b in word.encode()]), "<u4").tobytes()

    def _split(self, piece: str) -> bytes:
        return b"".join([self.words[w] for w in WORDS.findall(piece)])

    def encode(self, text: str) -> bytes:
        """Ids of ``text``. The strings of special tokens become those tokens."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return b"".join(self.table.special[p].to_bytes(4, "little") if i % 2 else self._plain(p) for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if SPACE_RUN.search(text):
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        first, *rest = text.split(" ")
        return self._split(first) + b"".join(map(self.after_space.__getitem__, rest))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Memory(dict):
    """Remembers the results of ``make``; ``trim`` empties it when it has grown too large."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


class BoundedMemory(Memory):
    """Remembers ids of words, and starts afresh as soon as they take more than HELD_BYTES."""

    held = 0

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        self.held += len(key) + len(value) + ENTRY_BYTES
        if self.held > HELD_BYTES:
            self.clear()
            self.held = len(key) + len(value) + ENTRY_BYTES
        self[key] = value
        return value


def codec(tokenizer_json: str) -> Codec:
    """The codec of this worker; it outlives a task, and with it the remembered words, until another operator begins."""
    return remembered(("codec", hash(tokenizer_json)), lambda: Codec(tokenizer_json))


def encode_texts(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """Add the token ids of each text: one row (row, ids), where ``row`` holds all columns of ``docs``.

    A null text counts as empty and gives no ids. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(texts: list[str | None]) -> dict:
        own = codec(shared.value)
        ids = [own.encode(t or "") for t in texts]
        starts = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(starts, np.frombuffer(b"".join(ids), "<i4"))}

    return map_texts(docs, text_col, docs.columns, work, "ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids") -> DataFrame:
    """Add the column ``decoded``: the text that the token ids of each row stand for. Null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        own = codec(shared.value)
        return ids.map(lambda i: None if i is None else own.decode(np.asarray(i, "<u4").tobytes()))

    return encoded.withColumn("decoded", decoded(ids_col))


def encoding_digests(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode each text and keep digests alone: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The ids are hashed as little-endian 32-bit integers, the decoded text as UTF-8. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(texts: list[str | None]) -> dict:
        own = codec(shared.value)
        out: dict = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in texts:
            ids = own.encode(text or "")
            out["n_tokens"].append(len(ids) // 4)
            out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
        return out

    return per_document(docs, id_col, text_col, work, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a public tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded with the 50k byte-level vocabulary, as digests."""
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
