"""Merging drops into a lake, once per file, and taking them out again: Silver always equals a full rebuild."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from breachlake.operators.ordering import medians_of_counts
from breachlake.plans import incidents as inc
from breachlake.plans import silver
from breachlake.plans.catalog import Lake
from breachlake.plans.incremental import first_rows, incidents_with_origin, merge_batch, merge_drops, open_drop_lake, refresh_silver, silver_table, withdraw_drops


def same(left, right):
    assert left.columns == right.columns
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_medians_of_counts(spark):
    draw = random.Random(5)
    rows = {c: [draw.choice([draw.random(), float(draw.randrange(4))]) for _ in range(n)] for c, n in (("odd", 301), ("even", 300), ("one", 1))}
    counted = [(c, v, 2) for c, values in rows.items() for v in values] + [(c, v, -1) for c, values in rows.items() for v in values]
    counts = spark.createDataFrame([*counted, ("odd", None, 999), ("gone", 1.0, 1), ("gone", 1.0, -1)], "column_name string, value double, n int")
    found = medians_of_counts(counts, [*rows, "gone", "none"])
    assert found == {**{c: pytest.approx(statistics.median(v)) for c, v in rows.items()}, "gone": None, "none": None}


def test_merge_and_withdraw_equal_rebuild(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    raws = {n: spark.read.parquet(f"{source}/{n}.parquet") for n in inc.FEEDS}
    late = F.coalesce(F.crc32("src_file") % 3 == 0, F.lit(False))  # in no order of time, so old rows lose to new ones
    lake = open_drop_lake(spark, f"{tmp_path}/lake", source)
    for name, raw in raws.items():
        assert merge_drops(lake, name, raw.where(~late)) and merge_drops(lake, name, raw.where(late))
        assert not merge_drops(lake, name, raw)
    refresh_silver(lake)
    assert first_rows(lake, inc.INCIDENTS)[1].count() > 0
    whole = Lake(spark, source, f"{lake.root}-whole")
    built = [f"silver/{n}" for n in (*inc.FEEDS, "silver_master", "silver_master_ml")]
    for table in (silver.silver_master, silver.silver_master_ml):
        same(table(lake), table(whole))
    versions = [lake.newest(p)["version"] for p in built]

    faulty = {n: raw.select("src_file").distinct().where(F.crc32("src_file") % 10 == 0) for n, raw in raws.items()}
    assert all([withdraw_drops(lake, n, f) for n, f in faulty.items()])
    assert not any(withdraw_drops(lake, n, f) for n, f in faulty.items())
    for name, raw in raws.items():
        raw.where(F.coalesce(F.crc32("src_file") % 10 != 0, F.lit(True))).write.parquet(f"{tmp_path}/left/{name}.parquet")
    spark.read.parquet(f"{source}/{inc.POLICY}.parquet").write.parquet(f"{tmp_path}/left/{inc.POLICY}.parquet")
    left = Lake(spark, f"{tmp_path}/left", f"{lake.root}-left")
    found = incidents_with_origin(lake)
    same(silver.silver_master_ml(lake), silver.silver_master_ml(left))
    assert found.count() == silver.silver_master(left).count()
    assert all(v != lake.newest(p)["version"] for v, p in zip(versions, built))

    for name, raw in raws.items():  # landed again, they bring the earlier tables back
        merge_drops(lake, name, raw)
    same(refresh_silver(lake), silver.silver_master(whole))
    versions = [lake.newest(p)["version"] for p in built]
    refresh_silver(lake)
    assert versions == [lake.newest(p)["version"] for p in built]


def test_each_micro_batch_is_merged_once(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{source}/{inc.INCIDENTS}.parquet")
    lake = open_drop_lake(spark, f"{tmp_path}/lake", source)
    for batch_id in (0, 1, 1, 0, 10):  # cuts through files, and repeats batches
        merge_batch(lake, inc.INCIDENTS, raw.where(F.col("src_line") % 3 == min(batch_id, 2)), batch_id)
    assert len(lake.parts(inc.INCIDENTS)) == 3
    same(silver_table(lake, inc.INCIDENTS), silver.silver_incidents(Lake(spark, source, f"{lake.root}-whole")))
