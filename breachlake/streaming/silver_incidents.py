"""Silver incidents maintained from Bronze incident rows arriving as a stream.

Each micro-batch becomes one part of a :class:`DropLake`: its first rows per incident and the counts of its values are
the state that later batches are compared with, so no batch reads or cleans earlier rows again. A new row can still change
the medians, and with them the fills and labels of earlier incidents. These are applied when Silver is read. The result
after the whole stream equals the batch Silver layer over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from breachlake.plans import incidents as inc
from breachlake.plans.incremental import DropLake, merge_batch, silver_table


def start_silver_incidents_stream(source: DataFrame, lake: DropLake, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start adding the rows of the streaming ``source`` to the incidents of ``lake``, each micro-batch once."""

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(lake, inc.INCIDENTS, batch, batch_id)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver(lake: DropLake) -> DataFrame:
    """Silver incidents over all rows received so far; written anew if rows have arrived since the last reading."""
    return silver_table(lake, inc.INCIDENTS)
