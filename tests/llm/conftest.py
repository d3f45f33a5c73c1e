"""Small corpus fixtures shared by all corpus operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents_frame, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicates, name conflicts."""
    return with_conflicting_columns(documents_frame(spark, EDGE_CASE_ROWS)).repartition(
        3
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents_frame(spark, [])
