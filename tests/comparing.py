"""Helpers for comparing results with each other and with DuckDB query results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronage.specs import inline_dependencies


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(statement))


def fetch_rows(statement: str, folder: str) -> list[tuple]:
    """Return a query's rows as tuples. The query may reference the library's SQL specs by name."""
    return [
        tuple(row.values())
        for row in run_sql(inline_dependencies(statement), folder).to_pylist()
    ]


def values(data: DataFrame | pa.Table, *columns: str) -> list:
    """Collect sorted tuples (scalars if one column is given), with dates and decimals as strings."""

    def normalize(value):
        return str(value) if isinstance(value, date | Decimal) else value

    table = _sort_table(data.select(list(columns)) if columns else data)
    rows = [tuple(map(normalize, row.values())) for row in table.to_pylist()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    left = _sort_table(actual)
    right = _sort_table(expected)
    assert left.schema == right.schema, f"{left.schema}\nis not\n{right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, not {right.num_rows}"
    for name in left.column_names:
        if not _columns_match(left[name], right[name]):
            pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs:\n{actual_row}\nis not\n{expected_row}"
            )


def _columns_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> bool:
    if not pa.types.is_floating(left.type):
        return left.equals(right)
    is_close = np.allclose(
        left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
    )
    return is_close and left.is_null().equals(right.is_null())


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    normalized_schema = pa.schema(
        (field.name, _normalize_type(field.type)) for field in table.schema
    )
    sort_fields = sorted(
        normalized_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.cast(normalized_schema)
    keys = pa.table(
        {field.name: _to_sort_key(table[field.name]) for field in sort_fields}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_list(dtype):
        return pa.list_(dtype.value_type)
    return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype


def _to_sort_key(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    if pa.types.is_list(column.type):
        return pa.array(map(repr, column.to_pylist()), pa.string())
    return column
