"""Validation checks that fail a job before it writes any output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, required: Iterable[str], dataset: str) -> None:
    """Raise ``ValueError`` with the sorted names of any missing required columns."""
    missing = sorted(name for name in required if name not in df.columns)
    if missing:
        raise ValueError(f"{dataset} lacks the required columns {missing}")


def require_rows(df: DataFrame, dataset: str) -> None:
    """Raise ``ValueError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise ValueError(f"{dataset} is empty")
