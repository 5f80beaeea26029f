"""Shared fixtures for the corpus operator tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_data(plant_data) -> str:
    """Return the sample feed directory, which also holds 1,000 documents with pages, labels and a benchmark."""
    return plant_data


@pytest.fixture(scope="module", autouse=True)
def no_frames_left_cached(spark):
    """Clear the cache after each module, since Spark checks every later plan and write against cached DataFrames."""
    yield
    spark.catalog.clearCache()
