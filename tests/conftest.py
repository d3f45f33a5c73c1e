"""Shared fixtures: a single Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from starsift.operators.lemmas import TableLemmatizer
from starsift.operators.polarity import Lexicon
from starsift.operators.scoring import LexiconScorer
from starsift.plans import inputs
from starsift.session import build_session
from starsift.sinks.store import Store
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with one task retry and a non-UTC time zone; neither may affect results."""
    session = build_session(
        "local[8, 2]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Short queries end before the JVM's optimizing compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def lexicon(spark, odd_dir) -> Lexicon:
    return inputs.lexicon(spark, odd_dir)


@pytest.fixture(scope="session")
def scorer(lexicon) -> LexiconScorer:
    return LexiconScorer(lexicon)


@pytest.fixture(scope="session")
def lemmatizer(spark, odd_dir) -> TableLemmatizer:
    return inputs.lemmatizer(spark, odd_dir)
