"""Skew-aware row windows over each stock's history.

A plain window partitioned by symbol sends all of a stock's rows to one task. That is the cheapest
plan for a stock with one bar a day, but a severe bottleneck for one that holds a third of the
table. ``Series`` counts the rows per stock first and handles the two cases separately:

* A short history is one window partition. All its steps share a single shuffle and sort.
* A long history is numbered by a range sort and split into equal-sized blocks, regardless of date
  distribution. Each block also gets a copy of the neighbouring rows that its window frames need.

The counts also determine the number of partitions. Adaptive query execution sizes partitions by
bytes, so it would otherwise coalesce a skewed stock's blocks, whose bars compress very well.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.operators.cleaning import clean_bars
from marketbars.operators.joins import join_lookup
from marketbars.operators.numbering import RANGE_COLUMN, number_rows
from marketbars.runtime import (
    group_row_limit,
    materialize,
    choose_partition_count,
    union_all,
)
from marketbars.schema import BAR_FIELDS, BAR_ORDER

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]
WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]

MAX_LISTED_SYMBOLS = 1_000
_BLOCKS_PER_LIMIT = 10
_POSITION = "_position"
_BLOCK = "_block"
_LOT = "_lot"


class HistorySplit(NamedTuple):
    """Short (single-task) and long histories with their row counts; None if a side is absent."""

    short: DataFrame | None
    long: DataFrame | None
    short_rows: int
    long_rows: int


def split_by_length(
    df: DataFrame,
    prepare: Transform,
    weights: DataFrame | None = None,
    prepare_long: Transform | None = None,
) -> HistorySplit:
    """Split the rows into short and long histories, and apply ``prepare`` to both.

    Short histories are repartitioned by symbol first, so ``prepare`` can group them without another
    shuffle. Pass ``weights`` to skip the counting pass: rows of ``symbol`` and ``n_bars`` that sum
    to at least each stock's row count. If more than ``MAX_LISTED_SYMBOLS`` histories are long, all
    are treated as long. ``prepare_long`` overrides ``prepare`` for long histories; use it when
    ``prepare`` would send a whole stock to one task.
    """
    spark = df.sparkSession
    prepare_long = prepare_long or prepare
    weights = df.selectExpr("symbol", "1 AS n_bars") if weights is None else weights
    lengths = (
        weights.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(F.sum("n_bars").alias("length"))
    )
    long_symbol = F.when(F.col("length") > group_row_limit(spark), F.col("symbol"))
    long_lengths = dict(
        lengths.groupBy(long_symbol).sum("length").take(MAX_LISTED_SYMBOLS + 2)
    )
    short_rows = long_lengths.pop(None, 0)
    n_partitions = choose_partition_count(spark, short_rows)
    if not long_lengths:
        return HistorySplit(
            prepare(df.repartition(n_partitions, "symbol")), None, short_rows, 0
        )
    log.info("splitting long histories, such as those of %s", sorted(long_lengths)[:10])
    if len(long_lengths) > MAX_LISTED_SYMBOLS:
        return HistorySplit(
            None, prepare_long(df), 0, lengths.agg(F.sum("length")).first()[0]
        )
    is_long = F.col("symbol").isin(list(long_lengths))
    short = df.filter(~is_long).repartition(n_partitions, "symbol")
    long = prepare_long(df.filter(is_long))
    return HistorySplit(prepare(short), long, short_rows, sum(long_lengths.values()))


@dataclass(frozen=True)
class Series:
    """Distinct bars ordered per stock, split into ``short`` and row-numbered ``long`` histories."""

    short: DataFrame | None
    long: DataFrame | None
    long_tasks: int
    most_rows: int
    history_key: tuple[str, ...] = ("symbol",)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        prepare: Transform = clean_bars,
        weights: DataFrame | None = None,
        prepare_long: Transform | None = None,
    ) -> Series:
        """Build a series of distinct, complete bars from typed rows.

        See ``split_by_length`` for the options.
        """
        short, long, short_rows, long_rows = split_by_length(
            df, prepare, weights, prepare_long
        )
        n_partitions = choose_partition_count(df.sparkSession, long_rows)
        long = None if long is None else _with_positions(long, n_partitions)
        return cls(short, long, n_partitions, short_rows + long_rows)

    def slide(self, step: WindowTransform, before: int = 0, after: int = 0) -> Series:
        """Add window columns by applying ``step(df, window)``.

        Its window frames may span up to ``before`` preceding and ``after`` following rows.
        """

        def apply_to_blocks(df: DataFrame) -> DataFrame:
            size = max(
                group_row_limit(df.sparkSession) // _BLOCKS_PER_LIMIT, before, after, 1
            )
            first_block = F.expr(f"greatest({_POSITION} - {after}, 0) DIV {size}")
            last_block = F.expr(f"({_POSITION} + {before}) DIV {size}")
            blocks = df.withColumn(
                _BLOCK, F.explode(F.sequence(first_block, last_block))
            )
            blocks = blocks.repartition(self.long_tasks, "symbol", _BLOCK)
            windowed = step(
                blocks, Window.partitionBy("symbol", _BLOCK).orderBy(_POSITION)
            )
            return windowed.filter(f"{_BLOCK} = {_POSITION} DIV {size}").drop(_BLOCK)

        return self._each(lambda df: step(df, self._whole_history()), apply_to_blocks)

    def numbered(self, name: str) -> Series:
        """Add a 1-based row number within each stock as ``name``."""

        def number_from_positions(df: DataFrame) -> DataFrame:
            keys = ["symbol", RANGE_COLUMN]
            starts = df.groupBy(*keys).agg(F.min(_POSITION).alias(name))
            starts = starts.withColumn(
                name, F.min(name).over(Window.partitionBy("symbol"))
            )
            joined = join_lookup(df, starts, keys)
            return joined.withColumn(name, F.col(_POSITION) - F.col(name) + 1)

        row_number = F.row_number().over(self._whole_history()).cast("bigint")
        return self._each(
            lambda df: df.withColumn(name, row_number), number_from_positions
        )

    def paged(self, page_size: int, before: int) -> Series:
        """Split the histories into pages and hash-partition them by symbol and page.

        Each row gets a ``page`` and a ``line`` within it, both 1-based. Later steps treat each page
        as a separate history, prefixed with copies of the ``before`` preceding rows, whose line
        numbers are below 1.
        """
        first_page, last_page = (
            f"(line + {offset} - 1) DIV {page_size} + 1" for offset in (0, before)
        )
        pages = (
            self.numbered("line")
            .rows()
            .withColumn("page", F.expr(f"explode(sequence({first_page}, {last_page}))"))
            .withColumn("line", F.expr(f"line - (page - 1) * {page_size}"))
            .withColumn(_LOT, F.xxhash64("symbol", "page"))
        )
        partitioned = pages.repartition(
            choose_partition_count(pages.sparkSession, self.most_rows), _LOT
        )
        return replace(
            self, short=partitioned, long=None, history_key=(_LOT, "symbol", "page")
        )

    def keep(self, condition: Column) -> Series:
        """Filter rows by ``condition``. Later steps treat the remaining rows as consecutive."""
        return self._each(
            lambda df: df.filter(condition),
            lambda df: _with_positions(materialize(df.filter(condition))),
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame."""
        return self.per_stock(lambda df: df.drop(_POSITION, RANGE_COLUMN, _LOT))

    def per_stock(self, transform: Transform) -> DataFrame:
        """Apply a per-stock transform and union the results. Short histories need no shuffle."""
        return union_all(
            transform(part) for part in (self.short, self.long) if part is not None
        )

    def _each(self, transform_short: Transform, transform_long: Transform) -> Series:
        short = None if self.short is None else transform_short(self.short)
        long = None if self.long is None else transform_long(self.long)
        return replace(self, short=short, long=long)

    def _whole_history(self) -> WindowSpec:
        return Window.partitionBy(*self.history_key).orderBy(*BAR_ORDER)


def _with_positions(df: DataFrame, ranges: int | None = None) -> DataFrame:
    return number_rows(df, BAR_FIELDS, _POSITION, start=0, ranges=ranges)
