"""The stages from raw documents to tokens, on invented rows."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from tests.llm.rows import documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_clean_documents(spark, tmp_path):
    docs = documents(spark).select("doc_id", "text", "lang", "source")
    passage = " ".join(f"asked{n}" for n in range(30))  # an invented test item
    own = [f"{word} " + " ".join(f"{word}{n}" for n in range(60)) for word in ("stone", "river", "paper")]
    more = [(100, own[0]), (101, own[0]), (102, own[1]), (103, own[2] + " " + passage), (104, "12 !?"), (105, None)]
    docs.union(spark.createDataFrame([(i, t, "aa", "s") for i, t in more], docs.schema)).selectExpr("*", "length(text) n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {100, 102} <= set(found) and not {101, 103, 104, 105} & set(found)
    assert all(r.n_tokens == len(r.ids) > 0 for r in found.values()) and found[102].lang == "aa"
