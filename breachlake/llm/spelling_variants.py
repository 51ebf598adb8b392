"""Groups words with their spelling variants, by permuterm rotations.

A word is marked with a terminator and rotated so that the edited character comes last. What stands before it is then
a prefix which all words share that differ from it in this character alone, and the word that lacks the character is
the prefix itself. So once all rotations are sorted, a word's neighbours by one replaced, inserted or deleted character
stand side by side in one range. A range has at most one word for each letter, however frequent its words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.staging import staged

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = "$"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z alone in lower case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, word), one for each run of Latin letters in the texts, with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.col(f"`{text_col}`").cast("string"), F.lit(WORD), F.lit(0))
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of ``words`` (word, n) as (before, edited, first): the text before the edited character, and this character.

    The rotation without an edited character stands for the word as what is left of a longer one. ``first`` marks one
    character in each run of equal ones, since deleting any of them leaves the same word.
    """
    word, size = F.col("word"), F.length("word")
    places = F.sequence(F.lit(1), size)
    cut = F.transform(places, lambda i: F.struct(
        F.concat(F.substring(word, i + 1, size), F.lit(END), F.substring(word, F.lit(1), i - 1)).alias("before"), F.substring(word, i, F.lit(1)).alias("edited"),
        (F.substring(word, i, F.lit(1)) != F.when(i > 1, F.substring(word, i - 1, F.lit(1))).otherwise("")).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.concat(F.substring(word, i + 1, size), F.lit(END), F.substring(word, F.lit(1), i)).alias("before"), F.lit("").alias("edited"), F.lit(False).alias("first")))
    return words.select("word", "n", F.explode(F.concat(cut, whole)).alias("turned")).select("word", "n", "turned.*")


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with any: how many words are one edit away (n_near), and the most frequent of them (best)."""
    group = Window.partitionBy("before")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct("n", "word")
    scanned = rotations(words).select(
        "word", "edited", "first", F.count("*").over(group).alias("size"), F.count_if(F.col("edited") == "").over(group).alias("shorter"), F.count_if("first").over(group).alias("longer"),
        F.first(one).over(ranked).alias("top"), F.nth_value(one, 2).over(ranked).alias("second"))
    replaced = F.col("size") - F.col("shorter") - 1
    near = F.when(F.col("edited") == "", F.col("longer")).otherwise(replaced + F.when(F.col("first"), F.col("shorter")).otherwise(0))
    best = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    best = F.struct((-best["n"]).alias("less"), best["word"].alias("word"))  # the least of these is the most frequent word
    return scanned.where("size > 1").select("word", near.alias("near"), best.alias("best")).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow links (word, form) to their ends: (word, root). They must not form circles.

    Each turn doubles the steps behind every link. Counts at least double from word to form, so a few turns suffice.
    """
    ends = staged(links.select("word", F.col("form").alias("root")))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not ends.join(onward, "root", "left_semi").take(1):
            return ends
        ends = staged(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2, word_col: str = "word") -> DataFrame:
    """One row per different word of ``words``: word, form, root, n, n_near and form_n.

    Words shorter than ``least_length`` characters or rarer than ``least_count`` are left out, null ones too. ``n_near`` counts
    the words that differ in exactly one inserted, deleted or replaced character. The most frequent of them, in a tie the
    first in order of code points, is the word's form if it is at least ``ratio`` times as frequent; else form and form_n
    are null. ``root`` is where the forms lead in the end, or the word itself.
    """
    word = F.col(f"`{word_col}`").alias("word")
    counted = staged(words.select(word).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    found = counted.join(neighbours(counted), "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = staged(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
