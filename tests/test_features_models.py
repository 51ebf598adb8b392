"""Feature preparation fitted on train rows only, split quotas, metrics and model persistence."""

from __future__ import annotations

import os
import tempfile

from breachlake.operators import features as fx


def test_test_quotas():
    assert fx.test_quotas({0: 435, 1: 415}, 0.2) == {0: 87, 1: 83}
    assert sum(fx.test_quotas({0: 1949, 1: 1850}, 0.2).values()) == 760
    assert fx.test_quotas({0: 1, 1: 1}, 0.2) == {0: 1, 1: 0}


def test_stratified_split_exact_and_stable(spark):
    # Made-up incident ids and labels for the test.
    rows = [(f"INC-{i:05d}", 1 if i % 7 < 3 else 0) for i in range(850)]
    df = spark.createDataFrame(rows, "incident_id string, y int")
    a = {r["incident_id"]: r["split"] for r in fx.stratified_split(df, "y", "incident_id").collect()}
    b = {r["incident_id"]: r["split"] for r in fx.stratified_split(df.repartition(7), "y", "incident_id").collect()}
    assert a == b and len(a) == 850
    ones = sum(1 for _, y in rows if y == 1)
    quotas = fx.test_quotas({0: 850 - ones, 1: ones}, 0.2)
    test_by_class = {c: sum(1 for k, y in rows if y == c and a[k] == "test") for c in (0, 1)}
    assert test_by_class == quotas


def test_caps_and_clip(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    caps = fx.caps_dict(fx.fit_caps(train, ["x"]))
    assert caps["x"] == (-0.5, 5.5)
    test = spark.createDataFrame([(100.0,), (None,)], "x double")
    assert [r[0] for r in fx.clip(test, caps).collect()] == [5.5, None]
    counts = {r["split"]: (r["below"], r["above"]) for r in fx.outlier_counts({"train": train, "test": test}, caps).collect()}
    assert counts == {"train": (0, 0), "test": (0, 1)}


def test_fills_scale_and_levels(spark):
    spec = fx.FeatureSpec(ordinal={}, onehot=["c"], capped=[], scaled=["x"], boolean=["b"], passthrough=[], label="y")
    train = spark.createDataFrame(
        [("b", 1.0, False, 0), ("a", 7.0, True, 1), ("c", 7.0, None, 0), ("b", 7.0, None, 1), (None, 9.0, None, 0)],
        "c string, x double, b boolean, y int",
    )
    fills = fx.fills_dict(fx.fit_fills(train, spec))
    assert fills == {"c": "nao_informado", "x": 7.0, "b": False}
    filled = fx.impute(train, fills, ["b"])
    scale = fx.scale_dict(fx.fit_robust_scale(filled, ["x"]))
    assert scale["x"] == (7.0, 1.0)
    levels = fx.levels_dict(fx.fit_onehot_levels(filled, ["c"], True))
    assert levels == {"c": ["a", "b", "c", "nao_informado"]}


def test_onehot_drop_first_and_unseen(spark):
    state = {
        "caps": {}, "fills": {"c": "nao_informado"}, "levels": {"c": ["a", "b", "c"]}, "scale": {},
        "ordinal": {}, "onehot": ["c"], "numeric": [], "boolean": [], "passthrough": [], "passthrough_fill": -1.0,
        "drop_first": True, "label": "y",
    }
    test = spark.createDataFrame([("a", 1), ("z", 0)], "c string, y int")
    out = fx.transform_gold(test, state).collect()
    assert fx.gold_feature_names(state) == ["c_b", "c_c"]
    assert [(r["c_b"], r["c_c"]) for r in out] == [(0.0, 0.0), (0.0, 0.0)]


def test_robust_scale_example(spark):
    train = spark.createDataFrame([(v,) for v in [1.0, 7.0, 7.0, 7.0, 9.0]], "x double")
    center, scale = fx.scale_dict(fx.fit_robust_scale(train, ["x"]))["x"]
    assert [(v - center) / scale for v in [1.0, 7.0, 7.0, 7.0, 9.0]] == [-6.0, 0.0, 0.0, 0.0, 2.0]


def test_ordinal_codes(spark):
    df = spark.createDataFrame([("micro",), ("grande",), ("nao_informado",), (None,)], "p string")
    out = [r[0] for r in fx.ordinal_codes(df, {"p": ["micro", "pequena", "media", "grande"]}).collect()]
    assert out == [0, 3, -1, -1]


def test_split_large_class_path_matches(spark, monkeypatch):
    import breachlake.operators.ordering as ordering

    # Made-up incident ids and labels for the test.
    rows = [(f"INC-{i:06d}", 1 if i % 5 < 2 else 0) for i in range(3000)] + [(None, 0)]
    df = spark.createDataFrame(rows, "incident_id string, y int").repartition(6)
    small = {r["incident_id"]: r["split"] for r in fx.stratified_split(df, "y", "incident_id").collect()}
    monkeypatch.setattr(ordering, "IN_MEMORY_LIMIT", 0)
    monkeypatch.setattr(ordering, "BRACKET_ACCURACY", 500)
    held = []
    original = ordering._ranked_near_targets

    def recording(*args):
        out = original(*args)
        held.append(out is not None)
        return out

    monkeypatch.setattr(ordering, "_ranked_near_targets", recording)
    large = {r["incident_id"]: r["split"] for r in fx.stratified_split(df, "y", "incident_id").collect()}
    assert large == small
    assert held == [True]


def test_values_at_ranks_both_paths(spark, monkeypatch):
    import numpy as np
    import breachlake.operators.ordering as ordering

    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 500, 2000)] + [("b", float(v)) for v in rng.normal(size=700)] + [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    targets = spark.createDataFrame([("a", 0), ("a", 1999), ("b", 350), (None, 1)], "g string, _r bigint")
    want = {}
    for g, r in [("a", 0), ("a", 1999), ("b", 350), (None, 1)]:
        want[(g, r)] = sorted(v for k, v in rows if k == g)[r]
    for limit in (None, 0):
        monkeypatch.setattr(ordering, "IN_MEMORY_LIMIT", 100_000 if limit is None else 0)
        got = {(r["g"], r["_r"]): r["_value"] for r in ordering.values_at_ranks(df, ["g"], "v", targets).collect()}
        assert got == want
