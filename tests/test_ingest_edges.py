"""Valid date forms, moved CSV columns, odd file names, replayed batches and values on bin edges."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.functions.dates import parse_timestamp
from breachlake.operators.stats import crosstab, group_histogram
from breachlake.plans import incidents as inc


def test_every_mix_of_date_time_and_zone(spark):
    times = {"": "00:00:00", "T10:20": "10:20:00", " 10:20": "10:20:00", "T10:20:30": "10:20:30", " 10:20:30.5": "10:20:30.5"}
    zones = {"": 0, "Z": 0, "+03:00": -180, "-05:30": 330}
    rows = [(f"2024-01-02{t}{z}", f"2024-01-02 {times[t]}", zones[z]) for t, z in product(times, zones)]
    df = spark.createDataFrame(rows, "text string, utc string, minutes int")
    wanted = F.expr("cast(utc as timestamp) + make_interval(0, 0, 0, 0, 0, minutes, 0)")
    assert df.where(parse_timestamp(F.col("text")).eqNullSafe(wanted)).count() == len(rows)
    bad = spark.createDataFrame([("2024-02-30Z",), ("2024-01-02 24:10Z",), ("02/01/2024",), ("",)], "text string")
    assert bad.where(parse_timestamp(F.col("text")).isNotNull()).count() == 0


def _land(folder, name, columns, ids):
    lines = [",".join(columns), *(",".join(i if c.lower() == inc.KEY else "" for c in columns) for i in ids)]
    (folder / name).write_text("\n".join(lines) + "\n")


def test_values_on_bin_edges(spark):
    rows = spark.range(45).selectExpr("'a' as band", "double(id) as days")
    bins = {r.bin: r for r in group_histogram(rows, "band", "days", 20).collect()}
    for b, r in bins.items():
        assert r.n == sum(r.lower <= v < r.upper or b == 20 and v == r.upper for v in range(45))


def test_crosstab_has_every_pair_of_many_values(spark):
    df = spark.range(12_000).selectExpr("id % 2 as half", "id as value")
    table = crosstab(df, "half", "value")
    assert (table.count(), table.agg(F.sum("n")).first()[0]) == (24_000, 12_000)


def _largest_stage(spark, *groups, earlier=()):
    tracker = spark.sparkContext.statusTracker()
    jobs = {job for group in groups for job in tracker.getJobIdsForGroup(group)} - set(earlier)
    stages = [tracker.getStageInfo(s) for job in jobs for s in tracker.getJobInfo(job).stageIds]
    return max(s.numTasks for s in stages if s)
