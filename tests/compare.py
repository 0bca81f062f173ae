"""Helpers for comparing rows regardless of order and for running the reference SQL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallyward.definitions import build_sql
from tallyward.sources.schemas import SCHEMAS


def run_sql(source: str | Path, statement: str) -> duckdb.DuckDBPyConnection:
    """Execute the statement in DuckDB against the input tables at `source`."""
    connection = duckdb.connect()
    for feed in SCHEMAS:
        path = Path(source, f"{feed}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(feed)
    return connection.execute(statement)


def get_reference_rows(source: str | Path, name: str) -> list[dict]:
    result = run_sql(source, build_sql(name))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def parse_amounts(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, records), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    return (1, round(value, 6) if isinstance(value, float) else value)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(data.collect() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    approx_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected_rows
    ]
    assert actual_rows == approx_rows


def assert_matches_reference(result: DataFrame, source: str | Path, name: str) -> None:
    reference = run_sql(source, build_sql(name))
    assert result.columns == [column[0] for column in reference.description]
    assert_same_rows(result, reference.fetchall())
