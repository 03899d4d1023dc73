"""Add expensive columns so that they are evaluated only once per row."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(
    df: DataFrame, columns: Mapping[str, Column], drop: Iterable[str] = ()
) -> DataFrame:
    """Add and drop columns like ``withColumns`` then ``drop``, but block predicate pushdown.

    Intended for expressions that parse text. The optimizer pushes a downstream filter below a
    projection by inlining the projected expressions, which would parse each row once per filtered
    field. Expressions inside a generator are not inlined.
    """
    excluded_columns = {*drop, *columns}
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = (name for name in df.columns if name not in excluded_columns)
    return df.select(*passthrough_columns, F.inline(F.array(values)))
