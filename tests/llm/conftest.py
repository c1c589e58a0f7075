"""Fixtures for capturing operators' physical plans and controlling their join strategy."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import physical_plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def without_broadcasts(monkeypatch) -> None:
    """Simulate a large corpus by disabling size-based lookup broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr("shelfwatch.operators.skew.MAX_BROADCAST_ENTRIES", -1)
    monkeypatch.setattr("shelfwatch.operators.skew.HOT_KEY_ROWS", 8)
