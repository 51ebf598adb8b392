"""Removal of repeated word windows, against a plain version that holds every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from breachlake.llm.window_dedup import Words, without_repeated_windows
from breachlake.session import work_dir
from tests.llm.rows import as_rows, documents

COLUMNS = ["doc_id", "n_words", "n_removed", "kept_sha256"]


def plain_cut(rows, window):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    count = Counter(tuple(w[k : k + window]) for _, w in texts for k in range(len(w) - window + 1))
    for i, words in texts:
        gone = {k + n for k in range(len(words) - window + 1) if count[tuple(words[k : k + window])] > 1 for n in range(window)}
        yield i, len(words), len(gone), hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()


@pytest.mark.parametrize("window", [35, 3])
def test_removal_matches_brute_force(spark, window):
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choices("abcdefgh", k=n))
    base, rows = [text(n) for n in (34, 35, 36, 200)], []
    for i in range(60):  # passages of just under, exactly and over 35 words between other words, and edited copies
        words = f"{text(rng.randint(0, 40))}  {rng.choice(base)}\n{text(rng.randint(0, 40))} {rng.choice(base)}".split(" ")
        words[rng.randrange(len(words))] = "x"
        rows.append((100 + i, " ".join(words), "r"))
    made = spark.createDataFrame(rows + [(None, base[3], "r")] * 3, "doc_id bigint, text string, found string")
    docs = documents(spark).selectExpr("doc_id", "text", "row as found").union(made).repartition(4)
    found = as_rows(without_repeated_windows(docs, window), *COLUMNS)
    assert found == sorted(plain_cut([(r.doc_id, r.text) for r in docs.collect()], window), key=str)


def test_runs_cover_every_window_once():
    rng = random.Random(1)
    for n in (0, 1, 34, 35, 36, 100, 500):
        words = Words((" " * (n % 3) + " \t".join(rng.choices(["a", "bb", "é"], k=n)) + "\n").encode())
        first, size, _ = words.runs(35)
        assert len(words) == n and size.sum() == max(0, n - 34) and (first[1:] == first[:-1] + size[:-1]).all() and size.max(initial=0) <= 28


def test_empty_table(spark):
    assert without_repeated_windows(documents(spark).where("false")).count() == 0


def test_only_the_table_still_read_stays_on_disk(spark):
    staged = lambda: set(Path(urlparse(work_dir(spark)).path).glob("staged-*"))
    before = staged()
    found = without_repeated_windows(documents(spark), 3)
    assert len(staged() - before) == 1 and found.count() == documents(spark).count()
