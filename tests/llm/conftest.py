"""Fixtures for inspecting the physical plans of multi-stage operators."""

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans
