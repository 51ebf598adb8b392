"""Operators on small hand-made tables, including both strategies of the order statistics."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from breachlake.operators import quality as q
from breachlake.operators import stats as st
from breachlake.operators.clean import apply_leakage_policy, dedup_rows, fill_median, keep_first, surplus_rows
from breachlake.operators.ordering import exact_quantiles, positions_within
from breachlake.operators.relational import dense_rank_within, ecdf_positions, left_join_suffixed, orphan_rows


def test_fill_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    filled, medians = fill_median(df, ["x"])
    assert medians["x"] == 2.5
    assert sorted(r[0] for r in filled.collect()) == [1.0, 2.0, 2.5, 2.5, 3.0, 4.0]


@pytest.mark.parametrize("limit", [None, 0])
def test_exact_quantiles_both_strategies_match_numpy(spark, limit):
    rng = random.Random(7)
    rows = []
    for g in ["hot", "cold", None]:
        n = {"hot": 400, "cold": 7, None: 5}[g]
        rows += [(g, float(rng.randint(0, 50))) for _ in range(n)]
    rows += [("hot", None), ("single", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], in_memory_limit=limit).collect()
    got = {r["g"]: (r["n"], r["q1"], r["q2"], r["q3"]) for r in out}
    for g in ["hot", "cold", None, "single"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = (len(vals), *np.quantile(vals, [0.25, 0.5, 0.75]))
        assert got[g][0] == want[0]
        assert got[g][1:] == pytest.approx(want[1:], rel=1e-12)


@pytest.mark.parametrize("limit", [None, 0])
def test_positions_within_hot_key_and_ties(spark, limit):
    rows = [("a", 1.0)] * 300 + [("a", 2.0)] * 5 + [("b", 1.0), ("b", 1.0), ("b", 3.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    out = positions_within(df, ["g"], [F.col("v")], in_memory_limit=limit).collect()
    for g in ["a", "b", None]:
        mine = sorted((r["_pos"], r["v"]) for r in out if r["g"] == g)
        assert [p for p, _ in mine] == list(range(len(mine)))
        assert [v for _, v in mine] == sorted(v for k, v in rows if k == g)
        assert all(r["_n"] == len(mine) for r in out if r["g"] == g)


@pytest.mark.parametrize("limit", [None, 0])
def test_ecdf_positions(spark, limit, monkeypatch):
    import breachlake.operators.ordering as ordering

    if limit is not None:
        monkeypatch.setattr(ordering, "IN_MEMORY_LIMIT", limit)
    df = spark.createDataFrame([("x", 1.0), ("x", 1.0), ("x", 3.0), ("y", 5.0)], "g string, v double")
    out = sorted((r["g"], r["v"], r["position"]) for r in ecdf_positions(df, ["g"], "v").collect())
    assert out == [("x", 1.0, 0.0), ("x", 1.0, 0.5), ("x", 3.0, 1.0), ("y", 5.0, 0.0)]


def test_keep_first_by_file_order_with_null_keys(spark):
    df = spark.createDataFrame(
        [("k", "f2", 1, "late"), ("k", "f1", 9, "first"), (None, "f3", 1, "n2"), (None, "f1", 5, "n1"), ("j", "f1", 1, "only")],
        "id string, src_file string, src_line long, v string",
    )
    out = {r["id"]: r["v"] for r in keep_first(df, ["id"], ["src_file", "src_line"]).collect()}
    assert out == {"k": "first", None: "n1", "j": "only"}


@pytest.mark.parametrize("limit", [None, 0])
def test_keep_first_cleans_every_row_and_keeps_one_of_equal_copies(spark, limit):
    rows = [("k", "f2", 1, " B "), ("k", "f1", 9, " A "), ("j", "f1", 1, " C "), ("copy", "f1", 2, " D "), ("copy", "f1", 2, " D "), (None, "f1", 3, None)]
    df = spark.createDataFrame(rows, "id string, src_file string, src_line long, v string")
    out = keep_first(df, ["id"], ["src_file", "src_line"], lambda part: part.withColumn("v", F.trim("v")), repeated_limit=limit)
    assert out.columns == df.columns
    assert {tuple(r) for r in out.collect()} == {("k", "f1", 9, "A"), ("j", "f1", 1, "C"), ("copy", "f1", 2, "D"), (None, "f1", 3, None)}
    assert out.count() == 4


@pytest.mark.parametrize("limit", [None, 0])
def test_surplus_rows_compares_equal_hashes_exactly(spark, limit):
    # NULLs leave no trace in a hash, so the first two rows share one although they differ.
    rows = [(None, "a", 1.0), ("a", None, 1.0), (None, None, float("nan")), (None, None, float("nan")), ("b", "c", 0.0), ("b", "c", -0.0), ("b", "c", 0.0), ("d", "e", None)]
    df = spark.createDataFrame(rows, "a string, b string, x double")
    assert [tuple(r) for r in surplus_rows(df, df.columns, "n", limit).collect()] == [(3,)]
    assert surplus_rows(df.where("false"), df.columns, "n", limit).first()["n"] == 0


def test_surplus_rows_shuffles_only_rows_whose_hash_repeats(spark, capsys):
    df = spark.range(1000).selectExpr("id div 2 * int(id < 4) + id * int(id >= 4) as id", "repeat('wide', 9) as text")
    out = surplus_rows(df, df.columns, "n")
    assert out.first()["n"] == 2
    out.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_keep_first_leaves_rows_without_repeats_in_place(spark, capsys):
    df = spark.range(50).select(F.col("id").cast("string").alias("id"), F.lit("f1").alias("src_file"), F.col("id").alias("src_line"))
    out = keep_first(df, ["id"], ["src_file", "src_line"])
    assert out.count() == 50
    capsys.readouterr()
    out.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_dedup_rows_keeps_first_copy(spark):
    df = spark.createDataFrame([("a", 1.0, "f2", 1), ("a", 1.0, "f1", 4), ("b", float("nan"), "f1", 1), ("b", float("nan"), "f1", 2)],
                               "k string, x double, src_file string, src_line long")
    out = sorted((r["k"], r["src_file"], r["src_line"]) for r in dedup_rows(df, ["src_file", "src_line"]).collect())
    assert out == [("a", "f1", 4), ("b", "f1", 1)]


def test_left_join_suffixed_and_orphans(spark):
    inc = spark.createDataFrame([("a", "n1"), (None, "n2"), ("c", "n3")], "id string, notes string")
    fin = spark.createDataFrame([("a", "fa", 1.0), (None, "fn", 2.0), ("z", "fz", 3.0)], "id string, notes string, loss double")
    out = left_join_suffixed(inc, [(fin, "_fin")], "id").collect()
    assert sorted(out[0].asDict()) == ["id", "loss", "notes", "notes_fin"]
    got = {r["id"]: (r["notes_fin"], r["loss"]) for r in out}
    assert got == {"a": ("fa", 1.0), None: ("fn", 2.0), "c": (None, None)}
    assert [r["id"] for r in orphan_rows(fin, inc, "id").collect()] == ["z"]


def test_dense_rank_nulls_last(spark):
    df = spark.createDataFrame([("s", "a", 9.0), ("s", "b", 9.0), ("s", "c", 4.0), ("s", "d", None)], "p string, k string, m double")
    out = {r["k"]: r["r"] for r in dense_rank_within(df, ["p"], F.desc_nulls_last("m"), "r").collect()}
    assert out == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_leakage_policy_drop(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "id int, score int, label int, notes_fin int, keep int")
    policy = spark.createDataFrame(
        [("t", "score", "r", "x", "remover"), ("t", "label", "r", "x", "remover"), ("t", "keep", "r", "x", "manter"), ("t", "gone", "r", "x", "remover_do_ml")],
        "dataset string, column_name string, risk_type string, rationale string, action string",
    )
    assert apply_leakage_policy(df, policy, "label").columns == ["id", "label", "keep"]


def _rule_count(spark, rows, schema, rule):
    df = spark.createDataFrame(rows, schema)
    return q.run_rules({"t": df}, [rule]).first()["affected_records"]


def test_rule_counts(spark):
    # Made-up keys, country codes and amounts, some deliberately invalid.
    keys = [("a",), ("a",), ("a",), (None,), (None,)]
    assert _rule_count(spark, keys, "k string", q.rule_not_null("t", "k", "pk_not_null", "", "")) == 2
    assert _rule_count(spark, keys, "k string", q.rule_unique("t", ["k"], "pk_unique", "", "")) == 3
    half = [(1.0,), (None,), (2.0,), (float("nan"),)]
    assert _rule_count(spark, half, "x double", q.rule_max_missing("t", {"x": True}, 0.5, "m", "", "")) == 0
    countries = [("US",), ("us",), ("USA",), ("US\n",), (None,)]
    assert _rule_count(spark, countries, "c string", q.rule_pattern("t", "c", "[A-Z]{2}", "iso", "", "")) == 4
    neg = [(-1.0, -2.0), (1.0, float("nan"))]
    assert _rule_count(spark, neg, "a double, b double", q.rule_non_negative("t", ["a", "b"], "nn", "", "")) == 2
    bounds = [(5.0, 10.0, None), (5.0, 10.0, 20.0), (25.0, 10.0, 20.0)]
    assert _rule_count(spark, bounds, "v double, lo double, hi double", q.rule_within_bounds("t", "v", "lo", "hi", "b", "", "")) == 2
    dom = [("ransomware",), ("Ransomware",), (None,)]
    assert _rule_count(spark, dom, "v string", q.rule_domain("t", "v", ["ransomware"], False, "d", "", "")) == 2
    assert _rule_count(spark, dom, "v string", q.rule_domain("t", "v", ["ransomware"], True, "d", "", "")) == 1


def test_rule_status(spark):
    df = spark.createDataFrame([(None,), ("a",)], "k string")
    rules = [q.rule_not_null("t", "k", "c1", "", ""), q.rule_no_duplicate_rows("t", ["k"], "w1", "", "")]
    out = {r["rule_id"]: (r["severity"], r["status"]) for r in q.run_rules({"t": df}, rules).collect()}
    assert out == {"c1": ("critical", "FAIL"), "w1": ("warning", "PASS")}


def test_correlation_pairwise(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (4.0, 9.0, 5.0)], "x double, y double, c double")
    out = {(r["x"], r["y"]): (r["n"], r["r"]) for r in st.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert out[("y", "x")][0] == 3
    assert out[("y", "x")][1] == pytest.approx(0.963123, abs=1e-6)
    assert out[("c", "x")][1] is None


def test_histogram_closed_last_bin(spark):
    df = spark.createDataFrame([("g", 0.0), ("g", 10.0), ("h", 3.0)], "b string, v double")
    out = {(r["b"], r["bin"]): r["n"] for r in st.group_histogram(df, "b", "v", 20).collect()}
    assert out[("g", 1)] == 1 and out[("g", 20)] == 1 and sum(v for (b, _), v in out.items() if b == "g") == 2
    assert sum(v for (b, _), v in out.items() if b == "h") == 1


def test_missingness_and_profile(spark):
    df = spark.createDataFrame([("a", 1.0), (None, float("nan")), ("b", None)], "s string, x double")
    miss = {r["column_name"]: (r["nulls"], r["null_pct"], r["rank"]) for r in st.missingness(df, "t", {"s": False, "x": True}).collect()}
    assert miss == {"x": (2, 66.67, 1), "s": (1, 33.33, 2)}
    prof = {r["column_name"]: (r["nulls"], r["distinct_values"], r["example"]) for r in st.column_profile(df, "t").collect()}
    assert prof == {"s": (1, 2, "a"), "x": (1, 2, "1.0")}


def test_bracketed_quantiles_match_numpy_with_hot_ties(spark, monkeypatch):
    import breachlake.operators.ordering as ordering

    rng = random.Random(11)
    rows = [("big", float(rng.randint(0, 10_000))) for _ in range(3000)]
    rows += [("tied", 5.0)] * 1500 + [("tied", float(v)) for v in range(40)]
    rows += [(None, float(v)) for v in range(300)] + [("tiny", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    monkeypatch.setattr(ordering, "BRACKET_ACCURACY", 200)

    def no_full_sort(*args, **kwargs):
        raise AssertionError("whole groups were ranked; the bracket should have held")

    monkeypatch.setattr(ordering, "_quantiles_from_positions", no_full_sort)
    out = ordering.exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"], in_memory_limit=0).collect()
    got = {r["g"]: (r["n"], r["a"], r["b"], r["c"], r["d"], r["e"]) for r in out}
    assert set(got) == {"big", "tied", None, "tiny"}
    for g in got:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g][0] == len(vals)
        assert got[g][1:] == pytest.approx(tuple(np.quantile(vals, [0.0, 0.25, 0.5, 0.9, 1.0])), rel=1e-12)
    whole = ordering.exact_quantiles(df, [], "v", [0.5], ["m"], in_memory_limit=0).first()
    assert whole["m"] == pytest.approx(float(np.quantile(np.array([v for _, v in rows]), 0.5)))
