"""Helpers for Spark jobs whose tasks work on Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most bytes of rows that Spark hands to a Python worker at once. One longer text still travels alone.
BATCH_BYTES = 8 << 20


_kept: dict[Hashable, object] = {}


def remembered(key: Hashable, make: Callable[[], object]) -> object:
    """What this worker last made under ``key``. It keeps one such object at a time; another key replaces it."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def release(forget: bool = True) -> None:
    """Give freed memory back to the system, since workers outlive their tasks; ``forget`` drops what is remembered too."""
    if forget:
        _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library alone has it
    if trim:
        trim(0)


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes as well as by rows, so that long texts don't pile up in a worker."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))


def map_texts(docs: DataFrame, text_col: str, keep: list[str], work: Callable[[list[str | None]], dict[str, list]], made: str) -> DataFrame:
    """Read the texts of ``docs`` in batches and return one row for each.

    Its first column ``row`` is a struct of the columns ``keep``, so that no name can clash; the others are
    those of the schema ``made``, filled by ``work`` from the batch's texts.
    """
    bound_batches(docs.sparkSession)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    fields = T.StructType.fromDDL(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = work(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["row"], *(out[n] if isinstance(out[n], pa.Array) else pa.array(out[n]) for n in fields.names)], ["row", *fields.names])
        release(forget=False)

    return packed.mapInArrow(run, T.StructType([packed.schema["row"], *fields]))


def per_document(docs: DataFrame, id_col: str, text_col: str, work: Callable[[list[str | None]], dict[str, list]], made: str) -> DataFrame:
    """``doc_id`` and the columns of ``made`` for each row of ``docs``; its other columns stay behind."""
    mapped = map_texts(docs, text_col, [id_col], work, made)
    return mapped.select(F.col(f"row.`{id_col}`").alias("doc_id"), *T.StructType.fromDDL(made).names)
