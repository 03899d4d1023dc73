"""Comparing results as unordered rows, with a tolerance for floating point."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[tuple],
    rtol: float = 1e-9,
) -> None:
    """Check that both have the same columns and, in any order, the same rows."""
    actual = _as_table(actual)
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    expected = _as_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    order = [(name, "ascending") for name in _sort_order(actual)]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        left, right = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(left.type):
            same = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol, atol=1e-12, equal_nan=True
            )
            same &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            same = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        wrong = np.flatnonzero(~same)
        assert not len(wrong), (
            f"{name} differs in {len(wrong)} rows, first in"
            f"\n{actual.take(wrong[:1]).to_pylist()}\n{expected.take(wrong[:1]).to_pylist()}"
        )


def _as_table(rows: DataFrame | pa.Table) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_order(table: pa.Table) -> list[str]:
    """Exact columns first, so that rounding noise cannot reorder the rows."""
    return sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
