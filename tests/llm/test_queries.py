"""Tests for invariants shared by all operators."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from jamline.llm import corpus, queries
from tests.llm.corpora import write_corpus

NATIVE_QUERIES = [
    queries.flag_benchmark_leaks,
    queries.apply_quality_rules,
    queries.scan_secrets,
    queries.mix_corpus,
]
PYTHON_UDF_QUERIES = [
    queries.score_quality,
    queries.pack_token_rows,
    queries.pseudonymize_documents,
    queries.remove_repeated_substrings,
    queries.deduplicate_lines,
    queries.group_near_duplicates,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_input_returns_no_rows_and_plans_have_no_cross_join(
    spark, tmp_path, capsys, query
):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    with patch.object(type(spark.range(0)), "write", property(explain_and_get_writer)):
        assert corpus.stage(query(spark, write_corpus(tmp_path))).collect() == []
    plans = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoop", plans)
    assert bool(re.search("EvalPython|InArrow|InPandas", plans)) == (
        query in PYTHON_UDF_QUERIES
    )


def test_large_lookup_table_is_not_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_rows in (10, 11):
        with patch.object(corpus, "MAX_BROADCAST_BYTES", 10 * len('{"id":0}')):
            session.range(100).join(
                corpus.materialize_lookup_table(session.range(n_rows)), "id"
            ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == (n_rows == 10)
