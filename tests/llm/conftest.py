"""Shared document fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(table, odd_rows) -> DataFrame:
    """Return edge-case rows in several files, with extra columns that clash with internal names."""
    docs = table(SCHEMA, odd_rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    return pin_as_parquet(docs.repartition(3))


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table(SCHEMA, [])
