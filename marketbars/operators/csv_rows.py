"""Parse CSV files into rows, resolving each file's columns from its own header.

The input is a DataFrame of *chunks*: the bytes of a file's ``header`` line, a ``body`` of complete
lines from that file, and a fallback ``symbol_tag`` for headers without a symbol column. A large
file spans multiple chunks. Other columns, such as the file name, pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import csv_text
from marketbars.operators.cleaning import cast_bars
from marketbars.operators.columns import with_columns_no_pushdown
from marketbars.schema import SOURCE_NAMES, COLUMN_ALIASES, TEXT_COLUMNS

CHUNK_BYTES = 1 << 20

(_SYMBOL_NAME,) = COLUMN_ALIASES["symbol"]


def split_into_chunks(
    objects_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split each object's binary ``content`` column into chunks.

    Only the chunks of large objects are shuffled, to distribute their parsing across tasks.
    """

    def split_header(df: DataFrame) -> DataFrame:
        text = F.make_valid_utf8(F.col("content").cast("string"))
        split_df = with_columns_no_pushdown(
            df, {"halves": F.split(text, "\n", 2)}, drop=["content"]
        )
        parts = {"header": F.get("halves", 0), "body": F.get("halves", 1)}
        return split_df.withColumns(parts).drop("halves")

    is_large = F.length("content") > piece_bytes
    body_chunks = F.regexp_extract_all(
        "body", F.lit(rf"(?s).{{1,{piece_bytes}}}+[^\n]*+\n?"), 0
    )
    chunks_df = split_header(objects_df.filter(is_large)).withColumn(
        "body", F.explode_outer(body_chunks)
    )
    spark = objects_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return split_header(objects_df.filter(~is_large)).union(
        chunks_df.repartition(n_partitions)
    )


def with_header_names(chunks_df: DataFrame) -> DataFrame:
    """Add ``names``, the array of column names parsed from ``header``."""
    return with_columns_no_pushdown(
        chunks_df, {"names": csv_text.parse_header(F.col("header"))}
    )


def has_symbol_column() -> Column:
    """Check whether the header ``names`` include the symbol column."""
    return F.array_contains("names", _SYMBOL_NAME)


def parse_text_rows(chunks_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse each data line into a row with ``symbol``, the ``*_text`` columns and ``is_ragged``.

    With ``keep_empty``, a chunk without data lines produces one row with a null ``is_ragged``.
    """
    position_columns = {name: f"position_{i}" for i, name in enumerate(SOURCE_NAMES)}
    layout = {
        "width": F.size("names"),
        **{
            column: csv_text.last_index_of(F.col("names"), F.lit(name))
            for name, column in position_columns.items()
        },
    }
    cells_df = _split_into_cells(chunks_df, layout, keep_empty)

    def get_cell(name: str) -> Column:
        return csv_text.cell_at(F.col("cells"), F.col(position_columns[name]))

    fields = {
        TEXT_COLUMNS[field]: F.coalesce(*map(get_cell, aliases))
        for field, aliases in COLUMN_ALIASES.items()
    }
    needs_tag = F.col(position_columns[_SYMBOL_NAME]).isNull()
    fields["symbol"] = F.when(needs_tag, F.col("symbol_tag")).otherwise(
        fields["symbol"]
    )
    fields["is_ragged"] = F.array_size("cells") != F.col("width")
    return cells_df.withColumns(fields).drop("cells", "symbol_tag", *layout)


def parse_typed_rows(chunks_df: DataFrame) -> DataFrame:
    """Parse each data line into a row of typed bar fields, without cleaning."""
    return cast_bars(parse_text_rows(chunks_df))


def encode_row_messages(chunks_df: DataFrame) -> DataFrame:
    """Encode each data line as a topic message: a JSON object mapping header names to cell values.

    Unknown columns are preserved. If a file has no symbol column, one is added from ``symbol_tag``.
    """
    payload_keys = F.array_distinct(F.array_append("names", _SYMBOL_NAME))
    positions = F.transform(
        payload_keys, lambda name: csv_text.last_index_of(F.col("names"), name)
    )
    layout = {"positions": F.map_from_arrays(payload_keys, positions)}
    cells_df = _split_into_cells(chunks_df, layout)

    def get_value(position: Column) -> Column:
        cell = csv_text.cell_at(F.col("cells"), position)
        return F.when(position.isNull(), F.col("symbol_tag")).otherwise(cell)

    payload = F.transform_values("positions", lambda _, position: get_value(position))
    return cells_df.select(
        get_value(F.col("positions")[_SYMBOL_NAME]).alias("message_key"),
        F.to_json(payload).alias("payload"),
    )


def _split_into_cells(
    chunks_df: DataFrame, layout: dict[str, Column], keep_empty: bool = False
) -> DataFrame:
    """Split each line into ``cells``, evaluating the ``layout`` columns only once per chunk."""
    layout_df = with_columns_no_pushdown(
        with_header_names(chunks_df), layout, drop=["header", "names"]
    )
    explode = F.explode_outer if keep_empty else F.explode
    lines_df = layout_df.withColumn(
        "line", explode(csv_text.lines(F.col("body")))
    ).drop("body")
    return with_columns_no_pushdown(
        lines_df, {"cells": csv_text.cells(F.col("line"))}, drop=["line"]
    )
