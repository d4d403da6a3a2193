"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from speedmend.llm.queries import read_table


@pytest.fixture(scope="session")
def documents(spark, sample_folder) -> DataFrame:
    return read_table(spark, sample_folder, "documents")


@pytest.fixture(scope="session")
def sample_texts(documents) -> dict[int, str]:
    return dict(documents.select("doc_id", "text").collect())
