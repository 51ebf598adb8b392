"""Near-duplicate groups and removal of repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from breachlake.llm import simhash, suffix_dedup
from breachlake.llm.components import components
from tests.llm.rows import as_rows, documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words] if words else []
    hashes = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None) for g in set(group)}
    want = sorted(((d, f"{f:016x}", least[group[i]]) for i, (d, f) in enumerate(rows)), key=str)
    assert as_rows(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id") == want
    first = simhash.first_of_each_group(docs)
    assert first.columns == docs.columns
    assert {r.doc_id for r in first.collect()} == set(least.values())


def test_chain_keys_and_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 40)  # so that dealing out large groups is tested too
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(-(1 << 63), 1 << 63, 30)}
    for start in list(prints)[:3]:
        for _ in range(60):
            near = start
            for bit in rng.choice(64, rng.integers(1, 5), replace=False).tolist():
                near ^= 1 << bit if bit < 63 else -(1 << 63)
            prints.add(near)
    found = {r.node: r.root for r in components(simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print bigint"))).collect()}
    todo, want = set(prints), {}
    while todo:
        waiting, members = [todo.pop()], set()
        while waiting:
            one = waiting.pop()
            members.add(one)
            near = {p for p in todo if ((p ^ one) & (2**64 - 1)).bit_count() <= 3}
            todo -= near
            waiting += near
        want |= {m: min(members) for m in members if len(members) > 1}
    assert found == want


def plain_cut(rows):
    first = defaultdict(lambda: float("inf"))
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for k in range(len(text) - 49) if i is not None else ():
            first[text[k : k + 50]] = min(first[text[k : k + 50]], i)
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 49) if i is not None else ():
            if first[text[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield i, len(text), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("chunk_bytes", [5_000, 5 << 20])
def test_repeats_match_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", chunk_bytes)
    docs = documents(spark)
    want = sorted(plain_cut([(r.doc_id, r.text) for r in docs.collect()]), key=str)
    assert as_rows(suffix_dedup.repeats_by_document(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_texts_are_cut_and_other_columns_kept(spark):
    docs = documents(spark)
    cut = suffix_dedup.without_repeats(docs)
    assert cut.columns == docs.columns
    kept = {r.doc_id: r for r in cut.collect()}
    whole = {r.doc_id: r for r in docs.collect()}
    assert 12 not in kept and kept[11].text == whole[11].text and kept[0].text in (None, "")
    assert all(r.kept == "k" and r.row == "r" for r in kept.values())


def test_one_row_stays_of_each_group(spark):
    one, two, three = ("the river runs by a stone", "nobody walks on wet paper today", "over there stand forty two houses")
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (3, two + " " + three)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert as_rows(kept, "doc_id", "text") == sorted([(1, one), (None, two), (3, three), (3, two + " " + three)], key=str)


def test_another_text_under_the_id_of_a_copy_stays(spark):
    shared, own = "".join(f"shared {i} " for i in range(20)), "".join(f"own text {i} " for i in range(20))
    docs = spark.createDataFrame([(1, shared), (2, shared), (2, own)], "doc_id bigint, text string")
    assert as_rows(suffix_dedup.without_repeats(docs), "doc_id", "text") == [(1, shared), (2, own)]


def test_chunks_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 10_000)
    sizes = {i: 3_000 if 500 <= i < 520 else 25_000 if i == 700 else 10 for i in range(1000)}
    docs = spark.createDataFrame([(i, "x" * n) for i, n in sizes.items()], "doc_id bigint, text string").repartition(3)
    texts, _, _ = suffix_dedup._deal(docs, "doc_id", "text", [])
    chunks = texts.groupBy("chunk").agg({"n_bytes": "sum", "doc_id": "count"}).collect()
    assert all(r["sum(n_bytes)"] <= 10_000 or r["count(doc_id)"] == 1 for r in chunks) and len(chunks) < 20


def test_empty_tables(spark):
    none = documents(spark).where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert suffix_dedup.repeats_by_document(none).count() == 0
