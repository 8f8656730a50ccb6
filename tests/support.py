"""Test helpers for building small tables, running DuckDB SQL and comparing results."""

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def get_shared_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(seconds: float) -> datetime:
    """Return a timestamp offset from the midnight two hours before DST starts in New York."""
    return datetime(2026, 3, 8) + timedelta(seconds=seconds)


def build_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with its declared schema from full tuples or possibly partial dicts."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: list | None) -> str:
    """Write the given rows as Parquet tables and return the data directory.

    Omitted tables are written empty. Passing None creates an empty directory for part files.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        path = data_dir / f"{table_name}.parquet"
        rows = tables.get(table_name, [])
        if rows is None:
            path.mkdir()
        else:
            pq.write_table(build_arrow_table(table_name, rows), path)
    return str(data_dir)


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    sql_module = import_module(query.__module__.replace(".queries", ".duckdb_sql"))
    return getattr(sql_module, query.__name__.upper(), None)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap each row's floats in `pytest.approx` for comparison with `collect_sorted_rows`."""
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, (
            name,
            actual_col.type,
            expected_col.type,
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name} differs: {[(a, b) for a, b in pairs if a != b][:5]}"
            )


def find_connected_components(edges: list) -> list[list]:
    """Find connected components by brute force, merging all collections that share a member."""
    components = []
    for edge in filter(None, map(set, edges)):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))
