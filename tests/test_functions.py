"""Column functions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from breachlake.functions.dates import elapsed_days, parse_timestamp, weekday_name
from breachlake.functions.distributions import t_two_sided_p
from breachlake.functions.flags import band, category_flag, coerce_boolean, rounded_delta, safe_ratio, threshold_flag
from breachlake.functions.numeric import round_half_even
from breachlake.operators.clean import normalize_columns


def test_normalize_columns_rejects_empty_and_colliding(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        normalize_columns(df.toDF("Total Loss", "total-loss"))
    with pytest.raises(ValueError):
        normalize_columns(df.toDF("ç", "b"))
    assert normalize_columns(df.toDF(" A.B ", "c")).columns == ["a_b", "c"]


def test_parse_timestamp(spark):
    # Made-up date texts, several deliberately malformed.
    rows = [
        ("2024-01-02",), ("2024-02-30",), (None,), ("",), (" 2016-01-06 ",), ("01/02/2024",),
        ("2016-08-11T09:30:00-03:00",), ("2016-03-19T23:59:59.250Z",), ("2017-06-12 14:05",), ("unknown",),
        ("2017-06-12 24:00:00",),
    ]
    out = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp(F.col("s"))).collect()]
    assert out[0] == dt.datetime(2024, 1, 2)
    assert out[1] is None and out[2] is None and out[3] is None
    assert out[4] == dt.datetime(2016, 1, 6)
    assert out[5] is None
    assert out[6] == dt.datetime(2016, 8, 11, 12, 30)
    assert out[7] == dt.datetime(2016, 3, 19, 23, 59, 59, 250000)
    assert out[8] == dt.datetime(2017, 6, 12, 14, 5)
    assert out[9] is None and out[10] is None


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)), (dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 11)), (None, dt.datetime(2024, 1, 1))],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()] == [0, -1, None]


def test_weekday_name(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10),), (None,)], "t timestamp")
    assert [r[0] for r in df.select(weekday_name(F.col("t"))).collect()] == ["Monday", None]


def test_round_half_even_numpy_rule(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()] == [0.12, 1.01, 2.68]


def test_flags_and_bands(spark):
    df = spark.createDataFrame([(-0.05,), (-0.051,), (None,)], "r double")
    assert [r[0] for r in df.select(threshold_flag(F.col("r") < -0.05)).collect()] == [0, 1, 0]
    sizes = spark.createDataFrame([(v,) for v in [99, 100, 499, 500, 4999, 5000, None]], "n bigint")
    got = [r[0] for r in sizes.select(band(F.col("n"), [100, 500, 5000], ["micro", "pequena", "media", "grande"], "nao_informado")).collect()]
    assert got == ["micro", "pequena", "pequena", "media", "media", "grande", "nao_informado"]
    cats = spark.createDataFrame([("ransomware",), ("apt",), (None,)], "v string")
    assert [r[0] for r in cats.select(category_flag(F.col("v"), ["ransomware"])).collect()] == [1, 0, 0]


def test_safe_ratio_and_delta(spark):
    df = spark.createDataFrame([(1.0, 3.0), (5.0, 0.0), (None, 2.0), (2.0, None)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"), 4)).collect()] == [0.3333, 0.0, 0.0, 0.0]
    assert [r[0] for r in df.select(rounded_delta(F.col("a"), F.col("b"), 4)).collect()] == [-2.0, 5.0, None, None]


def test_coerce_boolean(spark):
    df = spark.createDataFrame([(" True ",), ("no",), ("1",), ("F",), (None,)], "s string")
    assert [r[0] for r in df.select(coerce_boolean(F.col("s"), "s")).collect()] == [True, False, True, False, None]
    bad = spark.createDataFrame([("maybe",)], "s string")
    with pytest.raises(Exception):
        bad.select(coerce_boolean(F.col("s"), "s")).collect()


def test_student_t_p_values(spark):
    assert t_two_sided_p(spark, 2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    assert t_two_sided_p(spark, 1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert t_two_sided_p(spark, 0.0, 5) == pytest.approx(1.0)
    assert t_two_sided_p(spark, -2.228138852, 10) == pytest.approx(0.05, abs=1e-6)
