"""The version history of incidents against a plain loop over the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from breachlake.plans import impact, silver
from breachlake.plans.incidents import FILE_ORDER


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_loop_over_the_rows(spark, data_dir, folder):
    sf = f"{data_dir}/{folder}"
    raw = spark.read.parquet(f"{sf}/incidents_master.parquet").where("incident_id is not null").collect()
    columns = sorted(set(raw[0].asDict()) - set(FILE_ORDER))
    expected, last, version = [], {}, {}
    for row in sorted(raw, key=lambda r: (r["incident_id"], r["src_file"], r["src_line"])):
        key = row["incident_id"]
        before = last.get(key)
        changed = [] if before is None else [c for c in columns if repr(row[c]) != repr(before[c])]
        if before is None or changed:
            version[key] = version.get(key, 0) + 1
            expected.append((key, version[key], changed, row["src_file"], row["src_line"]))
        last[key] = row

    history = impact.incident_version_history(spark, sf).orderBy("incident_id", "version").collect()
    assert [(r["incident_id"], r["version"], r["changed_columns"], r["src_file"], r["src_line"]) for r in history] == expected
    assert [r["incident_id"] for r in history if r["is_current"]] == sorted(version)
    for one, following in zip(history, history[1:]):
        assert one["valid_to"] == (None if one["is_current"] else following["valid_from"])


def test_first_version_is_the_row_that_silver_keeps(spark, data_dir):
    sf = f"{data_dir}/odd"
    first = impact.incident_version_history(spark, sf).where("version = 1").select("incident_id", "valid_from")
    kept = silver.build_silver_layer(spark, sf).where(F.col("incident_id").isNotNull()).select("incident_id", "updated_at")
    assert first.exceptAll(kept).count() == kept.exceptAll(first).count() == 0
