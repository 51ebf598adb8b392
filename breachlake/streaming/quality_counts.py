"""Running counts of the row-level quality rules over streaming feeds.

Each feed's rules become one streaming global aggregate (``count_if`` per rule); Spark keeps
the running counts in its state store, checkpointed, so a restart resumes from them. The
complete result is written per micro-batch as a new version (written once, so a replay is
harmless); readers take the newest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breachlake.operators.quality import Rule, status_of
from breachlake.streaming.sinks import read_latest_batch, write_batch_once


def streaming_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Rules that a running aggregate can maintain (row and cell rules)."""
    return [r for r in rules if r.aggregate is not None]


def start_rule_counts(
    stream: DataFrame, dataset: str, rules: Sequence[Rule], sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the affected-record counts of ``dataset``'s streamable rules."""
    rs = [r for r in streaming_rules(rules) if r.dataset == dataset]
    counts = stream.agg(*[r.aggregate.cast("bigint").alias(f"_r{i}") for i, r in enumerate(rs)])
    long = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"_r{i}").alias("affected_records")) for i, r in enumerate(rs)])
        ).alias("_m")
    ).select(F.lit(dataset).alias("dataset"), "_m.*")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, sink_dir, batch_id)

    writer = long.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rule_counts_report(spark: SparkSession, sinks: Mapping[str, str], rules: Sequence[Rule]) -> DataFrame:
    """The latest counts of every feed with severity and status."""
    frames = [read_latest_batch(spark, path) for path in sinks.values()]
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    meta = spark.createDataFrame(
        [(r.dataset, r.rule_id, r.severity) for r in streaming_rules(rules)], "dataset string, rule_id string, severity string"
    )
    joined = meta.join(counts, ["dataset", "rule_id"], "inner")
    return joined.select(
        "dataset", "rule_id", "severity", status_of(F.col("affected_records"), F.col("severity")).alias("status"), "affected_records"
    )
