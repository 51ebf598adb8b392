"""Spelling variants against a plain version that compares all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from breachlake.llm.spelling_variants import spelling_variants, word_runs
from tests.llm.rows import documents

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows, key=str)


def test_variants_match_brute_force(spark):
    rng = random.Random(6)
    words = ["aaaaa", "aaaaaa", "aaaaaaa", "élans", "élan", None, ""]
    for base in ("river", "stones", "aabbaab", "überall"):
        for _ in range(60):  # words of few letters, so that runs, ties and chains of forms occur
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(own))
                own[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é", base[0]])
            words.append("".join(own))
    rows = [w for w in words for _ in range(rng.choice([1, 3, 4, 6, 12, 24, 50]))]
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in rows], "word string, n int").repartition(5))
    want = plain_variants(rows)
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()), key=str) == want
    assert len({r[2] for r in want}) < len(want) and any(r[1] not in (None, r[2]) for r in want)


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "ÉLAN Don't x²y_z", "w"), (2, None, "w"), (3, "", "w"), (None, "A1b", "w")], "doc_id bigint, text string, word string")
    assert sorted(((r.doc_id, r.word) for r in word_runs(docs).collect()), key=str) == sorted([(1, "Élan"), (1, "don"), (1, "t"), (1, "x"), (1, "y"), (1, "z"), (None, "a"), (None, "b")], key=str)
    assert spelling_variants(word_runs(documents(spark).where("false"))).count() == 0
