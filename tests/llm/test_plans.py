"""Tests for physical plan properties of the corpus operators that cannot be verified from their output."""

import re

import pytest

from logloom.llm import queries


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        queries.texts_without_boilerplate,
        queries.document_licenses,
        queries.personal_data_spans,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, odd_corpus, without_broadcasts, monkeypatch, query
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    plans.append(get_executed_plan(query(spark, odd_corpus)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_quality,
        queries.document_toxicity,
        queries.token_digests,
        queries.url_verdicts,
    ],
)
def test_inference_runs_once_with_column_pruning_and_no_shuffle(
    spark, empty_corpus, query
):
    plan = get_executed_plan(query(spark, empty_corpus))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert re.search(r"ReadSchema: struct<\w+:bigint,(text|url):string>", plan)
