"""Quality rules for documents, and removal of lines that one host repeats on very many of its documents.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm.staging import staged

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(WHITE))
    return F.when(bare != "", F.split(bare, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of 8 words that stands in the text twice or more."""

    def joined(hashes: Column) -> Column:
        windows = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(windows, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + n) for n in range(1, WINDOW)]))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))), lambda x: x["i"])))
        nothing = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words"))
        return F.aggregate(starts, nothing, lambda done, at: F.struct(
            (at + WINDOW).alias("upto"), (done["words"] + at + WINDOW - F.greatest(done["upto"], at)).alias("words")))["words"]

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), joined)
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def _measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per row: the rules' measures, and the hash and length of every normalised line."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    hashed = F.transform(lines, lambda line: F.struct(
        F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE)))).alias("line"), F.length(line).alias("chars")))
    counted = let(split_words(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"), repeated_words(words).cast("bigint").alias("n_repeat_words")))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{host_col}`").cast("string").alias("host"),
        counted.alias("counted"), F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"), hashed.alias("lines"),
    ).select("row", "doc_id", "host", "counted.*", "n_symbols", "n_dup_lines", "lines", F.aggregate("lines.chars", F.lit(0), lambda a, b: a + b).alias("line_chars"))


def judge_quality(
    docs: DataFrame, min_docs: int = 50, max_share: float = 0.01, least_left: float = 0.5, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    The base rules fail documents under 20 words, and those with over 30% of their words in repeated windows.
    Then a line that more than ``min_docs`` documents of a host have, and more than ``max_share`` of them, is
    taken out of all documents of the host; a document that keeps less than ``least_left`` of its line text is
    rejected. Lines are compared in lower case, without white space at their ends. Each row counts as a
    document. Null texts have no words; rows without a host form one host together.
    """
    measured = staged(_measures(docs, id_col, text_col, host_col))
    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"), F.explode("lines").alias("own")).select("row", "host", "own.*")
    once = measured.select(F.coalesce("host", F.lit("")).alias("host"), F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
    hosts = measured.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(F.count("*").alias("n_docs"))
    frequent = once.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_docs)
    frequent = frequent.join(hosts, "host").where(F.col("n") > max_share * F.col("n_docs")).select("host", "line")
    removed = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("chars").alias("removed"))

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("line_chars") - F.coalesce("removed", F.lit(0))
    return measured.drop("lines").join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("line_chars"))).alias("kept"), left.alias("n_chars_left"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document, with its source as the host."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
