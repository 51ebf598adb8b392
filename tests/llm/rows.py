"""Small invented documents, odd ones included: null, empty, blank, repeated, very long, and with clashing column names."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, kept string, print string, n_tokens string"


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["river", "stone", "a", "Élan", "don't", "walk", "paper", "42", "x²", "über", "the", "of"]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    shared, near = sentence(40), sentence(60)
    own = [sentence(n) for n in (1, 2, 3, 9, 30, 80, 200)]
    return [
        None, "", "  \n\t ", "Stone", *own, near, near, near + " end", f"{own[4]} {shared}", f"{shared}\n\n{own[5]}", f"x {shared} y {near}",
        "the the the " * 40, "word" * 3000, sentence(5000), "line one here\n" * 5, "tab\tand  two spaces \n end ", "emoji 😀 中文 text", "<|endoftext|> inside", "!!! ### $$$",
    ]


def documents(spark):
    """The texts, two rows of them repeated, one without an id."""
    rows = [(i, t) for i, t in enumerate(texts())] + [(5, texts()[5]), (None, texts()[9])]
    return spark.createDataFrame([(i, t, None, "host", "r", "k", "p", "n") for i, t in rows], SCHEMA).repartition(3)


def as_rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)
