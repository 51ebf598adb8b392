"""Language identification by cross-parsing with suffix automata.

For each language, a suffix automaton of labelled text knows all its substrings. A text is parsed greedily into
the longest phrases that the automaton knows; the better the language fits, the fewer phrases it takes.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.llm.tasks import map_texts

#: Words are made of letters and their marks, such as vowel signs; whatever else there is separates them.
LETTER, NO_LETTER = r"\p{L}", r"[^\p{L}\p{M}]"
HAS_LETTER, NO_LETTERS = regex.compile(LETTER), regex.compile(f"{NO_LETTER}+")
#: Places tried at once for the transitions of a state.
TRIED = 512
#: Characters parsed from one start. Longer texts are parsed in pieces of this length, side by side.
PIECE = 1000
GUESS = "lang_pred string, score double"
UNKNOWN = "und"


def letters(text: str | None) -> str:
    """The words of a text in lower case, each followed by one space."""
    if not text or not HAS_LETTER.search(text):
        return ""
    return f" {NO_LETTERS.sub(' ', text.lower()).strip()} "


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of each state of the automaton that accepts every substring of ``text``; 0 is no state, 1 the start."""
    steps: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for letter in text.tolist():
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(1)
        while at and letter not in steps[at]:
            steps[at][letter] = new
            at = link[at]
        if at:
            to = steps[at][letter]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at and steps[at].get(letter) == to:
                    steps[at][letter] = twin
                    at = link[at]
        last = new
    return steps


class Transitions:
    """The transitions of an automaton in one row of cells, in which those of all states are interleaved.

    State s finds its step by letter c in the cell base[s] + c, if that cell names s as its owner. So memory grows with the
    number of transitions, however many letters the alphabet has.
    """

    def __init__(self, steps: list[dict[int, int]], n_letters: int):
        cells = n_letters + sum(map(len, steps))
        self.base = np.zeros(len(steps), np.int32)
        free = np.ones(2 * cells + n_letters + TRIED, bool)
        free[:n_letters] = False  # so that no base is negative
        many = sorted((s for s, own in enumerate(steps) if len(own) > 1), key=lambda s: -len(steps[s]))
        lowest = n_letters
        for state in many:
            letters = np.fromiter(steps[state], np.int64, len(steps[state]))
            lowest += int(free[lowest:].argmax())
            start = lowest - int(letters.min())
            while True:
                if start + TRIED + n_letters > len(free):
                    free = np.append(free, np.ones(len(free), bool))
                fits = free[start + np.arange(TRIED) + letters[:, None]].all(axis=0)
                if fits.any():
                    break
                start += TRIED
                lowest += TRIED  # what stays free there is left to states with a single letter
            self.base[state] = start + int(fits.argmax())
            free[self.base[state] + letters] = False
        single = [(s, *next(iter(own.items()))) for s, own in enumerate(steps) if len(own) == 1]
        places = np.flatnonzero(free)
        places = np.append(places, len(free) + np.arange(max(0, len(single) - len(places))))
        if single:
            states, letters, _ = np.array(single).T
            self.base[states] = places[: len(single)] - letters
        size = int(self.base.max(initial=0)) + n_letters
        self.owner, self.next = np.zeros(size, np.int32), np.zeros(size, np.int32)
        for state, own in enumerate(steps):
            for letter, to in own.items():
                self.owner[self.base[state] + letter], self.next[self.base[state] + letter] = state, to

    def step(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The states that follow; 0 where there is none."""
        cell = self.base[state] + letter
        return np.where(self.owner[cell] == state, self.next[cell], 0)


class Parser:
    """Automata of all languages over one alphabet; letter 0 stands for all that no sample has."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        alphabet = sorted(set("".join(samples.values())))
        self.code = np.zeros(0x110000, np.uint8 if len(alphabet) < 255 else np.uint16)
        self.code[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.tables = [Transitions(suffix_automaton(self.encode(samples[lang])), len(alphabet) + 1) for lang in self.languages]

    def encode(self, text: str) -> np.ndarray:
        return self.code[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text takes [text, language], counted in parts: the last one by its share of the mean."""
        coded = [self.encode(t) for t in texts]
        pieces = [(i, c[s : s + PIECE]) for i, c in enumerate(coded) for s in range(0, len(c), PIECE)]
        pieces.sort(key=lambda p: -len(p[1]))
        owner = np.array([i for i, _ in pieces], np.int64)
        sizes = np.array([len(p) for _, p in pieces])
        grid = np.zeros((sizes.max(initial=0), len(pieces)), self.code.dtype)
        for column, (_, piece) in enumerate(pieces):
            grid[: len(piece), column] = piece
        live = np.searchsorted(-sizes, -np.arange(len(grid)), side="left")
        out = np.zeros((len(texts), len(self.languages)))
        for language, table in enumerate(self.tables):
            state, count = np.ones(len(pieces), np.int32), np.ones(len(pieces), np.int32)
            for row, n in zip(grid, live):
                letter = row[:n]
                at = table.step(state[:n], letter)
                ended = np.flatnonzero(at == 0)
                count[ended] += 1
                at[ended] = np.maximum(table.step(np.ones(len(ended), np.int32), letter[ended]), 1)
                state[:n] = at
            out[:, language] = np.bincount(owner, count, len(texts))
        return out

    def guess(self, texts: list[str | None]) -> dict[str, list]:
        """The best language of each text, and its share of the languages' fit; ``und`` for texts without letters."""
        known = [(i, own) for i, t in enumerate(texts) if (own := letters(t))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            sizes = np.array([len(t) for _, t in known])
            needed = self.phrases([t for _, t in known]) / sizes[:, None]
            fit = np.exp(-needed * np.log2(sizes + 1)[:, None])
            for (i, _), best, share in zip(known, needed.argmin(axis=1), fit.max(axis=1) / fit.sum(axis=1)):
                names[i], scores[i] = self.languages[best], float(share)
        return {"lang_pred": names, "score": scores}


def learn(labelled: DataFrame, sample_chars: int = 40_000, text_chars: int = 600, text_col: str = "text", lang_col: str = "lang") -> Parser:
    """Learn from a bounded sample: up to ``sample_chars`` characters per language, ``text_chars`` from each text.

    The sample has the different texts with the lowest hashes, so every language with any letters gets one. Rows
    without a language or without letters teach nothing.
    """
    words = F.regexp_replace(F.substring(f"`{text_col}`", 1, text_chars), f"{NO_LETTER}+", " ")
    rows = labelled.select(F.col(f"`{lang_col}`").alias("lang"), words.alias("words")).where(F.col("lang").isNotNull() & F.col("words").rlike(LETTER))
    rows = rows.withColumn("draw", F.xxhash64("words"))
    different = rows.select("lang", "draw", F.length(F.regexp_replace("words", " ", "")).alias("size")).distinct()
    sizes = {r["lang"]: r["size"] for r in different.groupBy("lang").agg(F.sum("size").alias("size")).collect()}
    samples: dict[str, str] = {}
    if sizes:
        # Hashes are spread evenly: below this limit lie some four times the characters needed.
        limits = [(lang, min((1 << 63) - 1, (4 * sample_chars << 64) // size - (1 << 63))) for lang, size in sizes.items()]
        limits = labelled.sparkSession.createDataFrame(limits, T.StructType([rows.schema["lang"], T.StructField("last", T.LongType())]))
        chosen = rows.join(F.broadcast(limits), "lang").where("draw <= last").select("lang", "draw", "words").distinct()
        for row in chosen.orderBy("draw", "words").collect():
            if len(samples.get(row["lang"], "")) < sample_chars:
                samples[row["lang"]] = samples.get(row["lang"], "") + letters(row["words"])
    return Parser({lang: text[:sample_chars] for lang, text in samples.items() if text})


def identify(docs: DataFrame, parser: Parser, keep: list[str], text_col: str = "text") -> DataFrame:
    """One row (row, lang_pred, score) per document; ``row`` holds its columns ``keep``.

    Null texts and texts without letters are ``und`` with score 0. Between languages that fit equally well, the first
    by name is taken. Long texts are read whole, in pieces, and repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def work(texts: list[str | None]) -> dict:
        parts = [shared.value.guess(texts[i : i + 500]) for i in range(0, len(texts), 500)]
        return {name: [x for part in parts for x in part[name]] for name in ("lang_pred", "score")}

    return map_texts(docs, text_col, keep, work, GUESS)


def held_out(id_col: str) -> Column:
    """A third of all documents, by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % 3 == 1, F.lit(False))


def with_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns; texts without any letters go.

    Rows without a language get the one that their text fits best, learned from the rows that have one. It stays null
    if there are none to learn from.
    """
    guessed = identify(docs, learn(docs, text_col=text_col, lang_col=lang_col), docs.columns, text_col)
    known = F.coalesce(F.col(f"row.`{lang_col}`"), F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")))
    return guessed.where(F.col(f"row.`{text_col}`").rlike(LETTER)).select(*[known.alias(c) if c == lang_col else F.col(f"row.`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    guessed = identify(docs, learn(docs.where(~held_out("doc_id"))), ["doc_id"])
    return guessed.select("row.doc_id", held_out("row`.`doc_id").alias("held_out"), "lang_pred", "score")
