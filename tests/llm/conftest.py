"""Fixtures for the corpus tests."""

from pathlib import Path

import pytest

from logloom.llm.frames import MAX_BROADCAST_SETTING
from logloom.session import SHUFFLE_PARTITIONS, settings
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_URLS,
    write_corpus,
)
from tests.llm.plain_conversations import EDGE_CASE_TURNS


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        yield


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every lookup uses the same plan as on a large corpus."""
    with settings(
        spark,
        {MAX_BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> Path:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (50, 1, 0),
            (50, 0, 0),
            (50, 1, None),
            (7, 1, 0),
            (0, 0, 0),
            (None, 0, 0),
            (3, None, 0),
            (999, 0, 0),
        ],
        benchmark=[
            (0, BENCHMARK_ITEM),
            (0, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (1, None),
            (2, ""),
            (3, "one"),
        ],
        pages=[
            *enumerate(EDGE_CASE_URLS),
            (None, EDGE_CASE_URLS[5]),
            (None, EDGE_CASE_URLS[5]),
        ],
        conversations=EDGE_CASE_TURNS,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> Path:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session", params=["generated", "odd_corpus", "empty_corpus"])
def corpus(request) -> Path:
    """Parametrize a test over the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
