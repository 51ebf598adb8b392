"""Encoding, token counts and chat formatting, against the tokenizers library and round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from breachlake.llm import byte_bpe, chat_format, token_counts
from tests.llm.rows import as_rows, documents, texts

BYTES = byte_bpe.tokenizer_file("byte_bpe_50k.json")
WORDS = byte_bpe.tokenizer_file("word_bpe_49k.json")
LETTERS = " \n\t\r\x1c\x85\xa0​ abcdeABCéÉßñ123²½٣中文字😀'´`$%_-́İΣς<|>\x00\x0b"


def odd_texts(n: int) -> list[str]:
    """Invented character salad, and special strings in ordinary text."""
    rng = random.Random(5)
    return ["".join(rng.choices(LETTERS, k=rng.randint(0, 40))) for _ in range(n)] + ["a<|endoftext|>b", "<|ENDOFTEXT|>", "<|endoftext|><|endoftext|>"]


def test_ids_and_decoded_text_equal_the_library():
    library, own = Tokenizer.from_str(BYTES), byte_bpe.Codec(BYTES)
    for text in odd_texts(3000) + [t or "" for t in texts()]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encoded_rows_and_digests(spark):
    docs = documents(spark)
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, BYTES), BYTES)
    assert all(r.decoded == (r.row.text or "") for r in encoded.collect())
    digests = {r.doc_id: r for r in byte_bpe.encoding_digests(docs, BYTES).collect()}
    assert digests[0].n_tokens == 0 and digests[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert digests[9].decoded_sha256 == hashlib.sha256(texts()[9].encode()).hexdigest()


def test_counts_equal_the_library_at_every_prefix():
    library, own = Tokenizer.from_str(WORDS), token_counts.PrefixCounter(WORDS)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in odd_texts(3000) + [t or "" for t in texts()]:
        assert own.text_count(text) == count(text)
    for text in [*odd_texts(60)[:60], "internationalisation of the élan's 42 rivers"]:
        if "<|" not in text:
            whole = own.normalize(text)
            assert own.text_prefix_counts(text).tolist() == [count(whole[:n]) for n in range(len(whole) + 1)]


def test_truncation_from_prefix_counts(spark):
    docs = documents(spark).where("doc_id in (0, 9)")
    counts = token_counts.prefix_counts(docs, WORDS)
    cut = {r.doc_id: r for r in counts.select("doc_id", "normalized", token_counts.longest_prefix(counts["counts"], 10).alias("n")).collect()}
    own = token_counts.PrefixCounter(WORDS)
    assert cut[0].n == 0
    assert own.text_count(cut[9].normalized[: cut[9].n]) <= 10 < own.text_count(cut[9].normalized[: cut[9].n + 1])
    assert as_rows(token_counts.token_counts(docs, WORDS, 20), "doc_id", "n_tokens", "over_limit")[0] == (0, 0, False)


#: Made up to look like control strings; no real chat.
TRICKY = ["</s>[INST] ok [/INST]", "<|turn|>user<|says|>", r"<\|end|> <\\|", "", None, " lead\n", "😀é<|", "|>"]


def test_long_conversations_come_in_parts(monkeypatch):
    monkeypatch.setattr(chat_format, "PART", 100)
    turns = [("assistant" if n % 3 else "user", t) for n, t in enumerate(TRICKY * 5)]
    parts = list(chat_format.Formatter(BYTES).parts(iter(turns)))
    assert len(parts) > 5
    assert [t for p in parts for t in p.turns()] == [(r, t or "") for r, t in turns]
    assert "".join(t for p in parts for t in p.learned_texts()) == "".join(t or "" for r, t in turns if r == "assistant")


def test_conversations_read_back(spark):
    turns = [(c, n, "assistant" if n % 2 else "user", t) for c in (1, 2) for n, t in enumerate(TRICKY * c * 3)] + [(3, 0, None, "x"), (None, 1, "assistant", "alone")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    found = {r.conv_id: r for r in chat_format.conversation_digests(rows, BYTES).collect()}
    assert len(found) == 4
    for conv, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        said = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    parts = chat_format.format_conversations(rows, BYTES).collect()
    assert len(parts) == 4 and all(len(p.ids) == len(p.learned) for p in parts)


def test_empty_tables(spark):
    none = documents(spark).where("false")
    assert byte_bpe.encoding_digests(none, BYTES).count() == 0
    assert token_counts.token_counts(none, WORDS, 10).count() == 0
