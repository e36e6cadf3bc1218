"""Shared fixtures, including edge-case inputs that every operator must handle."""

import pytest

from penstock.llm.bpe import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, table, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return add_conflicting_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()
