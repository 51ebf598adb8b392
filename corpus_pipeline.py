"""Turns raw documents into training tokens, in stages that can be resumed from their written tables.

Each stage takes (spark, docs, sf_dir), works on all rows that the stage before it kept, and returns a DataFrame.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm import byte_bpe, decontaminate, language_id, simhash, suffix_dedup
from breachlake.llm.staging import discard, recorded, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


#: Folders of the tables that the latest stage works with.
_IN_USE: list[str] = []


def tidy(stage: Stage) -> Stage:
    """``stage``, which first drops the working tables of the stage before it, since that one's result has been written.

    They stay if ``docs`` still reads them.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = {file.rpartition("/")[0].rpartition("/")[2] for file in docs.inputFiles()} if _IN_USE else set()
        if not any(path.rpartition("/")[2] in read for path in _IN_USE):
            for path in _IN_USE:
                discard(spark, path)
            _IN_USE.clear()
        with recorded(_IN_USE):
            return stage(spark, docs, sf_dir)

    return run_stage


@tidy
def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; where none is given, the identified one is filled in."""
    return language_id.with_languages(docs)


@tidy
def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


@tidy
def repeats_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; ``n_chars`` is counted anew."""
    return suffix_dedup.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


@tidy
def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@tidy
def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, lang, source, n_tokens, ids."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("row.doc_id", "row.lang", "row.source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language", in_a_language),
    ("near duplicates", near_copies_removed),
    ("repeated passages", repeats_removed),
    ("benchmark passages", benchmark_free),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
