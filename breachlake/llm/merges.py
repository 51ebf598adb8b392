"""Byte-pair merge tables read from a public tokenizer file."""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

NEVER = 1 << 30
#: Parts up to which a word counts as short: scanning its rank array is then quicker than a heap.
SHORT = 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabularies of byte-level tokenizers."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeTable:
    """Merges as ``rank_of[left << 17 | right]``, and the token that each rank makes."""

    def __init__(self, tokenizer_json: str):
        parsed = json.loads(tokenizer_json)
        model = parsed["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.suffix: str = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.byte_ids = [self.vocab[c] for c in letters]
        self.last_ids = [self.vocab[c + self.suffix] for c in letters]
        self.rank_of: dict[int, int] = {}
        self.made: list[int] = []
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            token = self.vocab[left + right]
            pair = self.vocab[left], self.vocab[right]
            self.rank_of[pair[0] << 17 | pair[1]] = rank
            self.made.append(token)
            self.halves.setdefault(token, pair)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token id; special tokens stand for their own text."""
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        out = [b""] * (1 + max([*self.vocab.values(), *self.special.values()]))
        for token, i in self.vocab.items():
            if token not in self.special:
                out[i] = bytes(byte_of[c] for c in token.removesuffix(self.suffix))
        for token, i in self.special.items():
            out[i] = token.encode()
        return out

    def merge(self, parts: list[int]) -> list[int]:
        """Merge neighbouring parts of one word, lowest rank first and leftmost among equals."""
        if len(parts) > SHORT:
            return self._merge_long(parts)
        rank_of, made = self.rank_of.get, self.made
        ranks = [rank_of(a << 17 | b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            parts[at] = made[best]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << 17 | parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] << 17 | parts[at + 1], NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same result through a heap, so that a word without spaces of any length takes n log n steps."""
        rank_of, n = self.rank_of.get, len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank_of(parts[i] << 17 | parts[i + 1], NEVER)) < NEVER]
        heapify(heap)
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = self.made[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of(parts[i] << 17 | parts[k], NEVER)) < NEVER:
                    heappush(heap, (r, i, parts[i], parts[k]))
            if (h := before[i]) >= 0 and (r := rank_of(parts[h] << 17 | parts[i], NEVER)) < NEVER:
                heappush(heap, (r, h, parts[h], parts[i]))
        return [p for p in parts if p >= 0]
