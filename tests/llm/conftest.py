"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.group import GroupedData
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def without_python_tasks(monkeypatch):
    """Fail a test that runs Python on the executors."""

    def fail_on_call(*args, **kwargs):
        raise AssertionError("This operator must use only built-in functions")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_call)
    monkeypatch.setattr(GroupedData, "applyInArrow", fail_on_call)
    monkeypatch.setattr(DataFrame, "rdd", property(fail_on_call))


@pytest.fixture(autouse=True)
def small_arrow_batches(session_setting):
    """Reduce the Arrow batch size so groups span multiple batches, as they do on real data."""
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
