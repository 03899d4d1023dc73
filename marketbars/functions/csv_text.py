"""Parse lines and cells from CSV files whose headers may differ.

Spark's CSV reader applies one schema to all files by position. Parsing each line into an array of
cells instead lets us resolve columns by name per file and detect ragged rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(cell.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(cell)


def cells(line: Column) -> Column:
    """Split a line into unquoted cells without trimming whitespace."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header(first_line: Column) -> Column:
    """Parse column names from the bytes of a file's first line, stripping any byte order mark."""
    return cells(F.regexp_replace(_text(first_line), r"^\uFEFF|\r?\n?\z", ""))


def lines(body: Column) -> Column:
    """Split bytes into non-empty lines, stripping LF or CRLF line endings."""
    return F.array_remove(F.split(_text(body), r"\r?\n|\r\z"), "")


def cell_at(row: Column, index: Column) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or out of bounds."""
    return F.nullif(F.get(row, index), F.lit(""))


def last_index_of(header: Column, name: Column) -> Column:
    """Return the zero-based index of the last occurrence of ``name``, or null if it is absent."""
    reverse_pos = F.nullif(F.array_position(F.reverse(header), name), F.lit(0))
    return (F.size(header) - reverse_pos).cast("int")


def _text(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))
