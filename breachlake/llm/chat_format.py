"""Conversations as training texts, with a loss mask over the tokens of the assistant's turns.

A conversation is rendered as one text and encoded once, with the character offsets of its tokens. The sorted
spans of the assistant's turns are then found among the sorted token spans by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breachlake.llm.byte_bpe import tokenizer_file
from breachlake.llm.tasks import bound_batches

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Characters after which a very long conversation is encoded in parts. Parts end between turns, where no token can.
PART = 1 << 20
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_RENDERED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash inside each ``<|``, with which all control strings begin."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@dataclass
class Part:
    """A rendered stretch of a conversation, its token ids, and whether each token is learned from."""

    text: str
    ids: np.ndarray
    spans: np.ndarray
    learned: np.ndarray

    def turns(self) -> list[tuple[str, str]]:
        """Roles and texts, read back from the rendered text."""
        return [(unescape(role), unescape(said)) for role, said in _RENDERED.findall(self.text)]

    def learned_texts(self) -> Iterator[str]:
        """What the mask covers, one text for each unbroken run of learned tokens."""
        edges = np.flatnonzero(np.diff(self.learned.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        for first, last in edges:
            yield unescape(self.text[self.spans[first, 0] : self.spans[last - 1, 1]])


class Formatter:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.add_special_tokens([TURN, SAYS, END])

    def parts(self, turns: Iterator[tuple[str | None, str | None]]) -> Iterator[Part]:
        rendered, learned, size = [], [], 0
        for role, text in turns:
            head, body = TURN + escape(role or "") + SAYS, escape(text or "")
            if role == LEARNED_ROLE and body:
                learned.append((size + len(head), size + len(head) + len(body)))
            rendered.append(head + body + END)
            size += len(rendered[-1])
            if size > PART:
                yield self._part("".join(rendered), learned)
                rendered, learned, size = [], [], 0
        if rendered:
            yield self._part("".join(rendered), learned)

    def _part(self, text: str, learned: list[tuple[int, int]]) -> Part:
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(encoded.offsets, np.int64).reshape(-1, 2)
        turns = np.array(learned, np.int64).reshape(-1, 2)
        first = np.searchsorted(spans[:, 1], turns[:, 0], side="right")
        last = np.searchsorted(spans[:, 0], turns[:, 1], side="left")
        edges = np.zeros(len(spans) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, last, -1)
        return Part(text, np.array(encoded.ids, np.int32), spans, np.cumsum(edges)[:-1] > 0)


def _by_conversation(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    named = turns.select(*[F.col(f"`{c}`").alias(n) for c, n in ((id_col, "conv_id"), (turn_col, "turn"), (role_col, "role"), (text_col, "text"))])
    return named.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str | None, str | None]]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for conv, own in groupby(rows, key=lambda row: row[0]):
        yield conv, ((role, text) for _, role, text in own)


def format_conversations(
    turns: DataFrame, tokenizer_json: str, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row (conv_id, part, text, ids, learned) per conversation, or several for very long ones.

    Turns stand in the order of ``turn``, those that share a number by role and text. Null roles and texts count
    as empty, and rows without a conversation form one. ``learned`` marks the tokens of the assistant's texts.
    """
    bound_batches(turns.sparkSession)
    grouped = _by_conversation(turns, id_col, turn_col, role_col, text_col)
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter = Formatter(shared.value)
        for conv, said in _conversations(batches):
            for number, part in enumerate(formatter.parts(said)):
                yield pa.RecordBatch.from_pylist([{"conv_id": conv, "part": number, "text": part.text, "ids": part.ids, "learned": part.learned}], schema=fields)

    kind = grouped.schema["conv_id"].dataType.simpleString()
    fields = pa.schema([("conv_id", {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())), ("part", pa.int32()), ("text", pa.string()), ("ids", pa.list_(pa.int32())), ("learned", pa.list_(pa.bool_()))])
    return grouped.mapInArrow(run, f"conv_id {kind}, part int, text string, ids array<int>, learned array<boolean>")


def conversation_digests(turns: DataFrame, tokenizer_json: str, **columns: str) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn), loss_chars and loss_sha256 (all
    text under the mask), formatted_chars, and n_tokens with n_learned of them. Memory holds one part at a time.
    """
    names = {"id_col": "conv_id", "turn_col": "turn", "role_col": "role", "text_col": "text"} | columns
    bound_batches(turns.sparkSession)
    grouped = _by_conversation(turns, **names)
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer_json)
    made = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens", "n_learned"]

    def digest(formatter: Formatter, conv: object, said: Iterator) -> tuple:
        all_turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted = n_tokens = n_learned = 0
        for part in formatter.parts(said):
            for role, text in part.turns():
                all_turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for text in part.learned_texts():
                loss.update(text.encode())
                loss_chars += len(text)
            formatted += len(part.text)
            n_tokens += len(part.ids)
            n_learned += int(part.learned.sum())
        return conv, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), formatted, n_tokens, n_learned

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter, rows = Formatter(shared.value), []
        for conv, said in _conversations(batches):
            rows.append(digest(formatter, conv, said))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], made)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], made)

    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_tokens bigint, n_learned bigint")
