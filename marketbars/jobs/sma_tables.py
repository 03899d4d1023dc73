"""Moving average tables, one per period, with incremental updates that match a full rebuild."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.cleaning import drop_incomplete
from marketbars.operators.moving_averages import moving_averages, unpivot_periods
from marketbars.operators.revisions import (
    MONTH_COUNTS_SCHEMA,
    MONTH_KEY,
    action_column,
    affected_months,
    averages_between,
    month_counts,
    revised_averages,
)
from marketbars.operators.series import Series
from marketbars.operators.trailing import batched_means
from marketbars.runtime import (
    run_in_parallel,
    materialize,
    scratch_space,
    symbol_buckets,
    union_all,
)
from marketbars.schema import BAR_FIELDS, MEASURES, PERIODS, SMA_COLUMNS, SMA_SCHEMA
from marketbars.sources.tables import ACTION, DELETED, INSERTED, UPDATED, ParquetTable

# Measures and averages have too many distinct values per file to benefit from dictionary encoding.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": False for name in (*MEASURES, *SMA_COLUMNS)
}


class SmaTables:
    """Per-period SMA tables and monthly bar counts per symbol, stored in ``folder``.

    Each period table is an ``sma=<period>`` partition of ``averages``, so all are updated together.
    They are subpartitioned by year and symbol hash. Updates and lookups read only the partitions
    of the symbols involved, and updates also prune to the years that their windows span.

    The ``load_id`` makes updates idempotent: if a run fails between writing the averages and the
    counts, a retry starts from the state before that load and writes only what is missing.
    Other loads are rejected until the retry succeeds or the tables are rebuilt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, periods: Sequence[int] = PERIODS
    ):
        self.spark = spark
        self.periods = tuple(periods)
        self.averages = ParquetTable(
            spark,
            f"{folder}/averages",
            f"period INT, {SMA_SCHEMA}",
            key=("period", *BAR_FIELDS),
            partition_by={
                "sma": "period",
                "year": "year(trade_date)",
                **symbol_buckets(spark),
            },
            options=_NO_DICTIONARY_OPTIONS,
            revisions_apart=True,
        )
        self.counts = ParquetTable(
            spark,
            f"{folder}/month_counts",
            MONTH_COUNTS_SCHEMA,
            MONTH_KEY,
            symbol_buckets(spark),
        )

    def read(self) -> DataFrame:
        """Return the averages for all periods, with a ``period`` column."""
        return self.averages.read()

    def read_period(self, period: int) -> DataFrame:
        """Return the averages for one period, with a ``period`` column."""
        return self.averages.read(near=self._pattern(period))

    def lookup(self, symbol: str, period: int) -> DataFrame:
        """Return all rows for a symbol, including warm-up rows. Uses an exact, literal match."""
        if symbol is None:
            raise ValueError("a stock name is required")
        matches_symbol = F.col("symbol") == F.lit(symbol)
        return self.averages.read(
            where=matches_symbol, near=self._pattern(period, symbol)
        )

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the tables with the averages of the distinct, complete bars in ``df``."""
        load_id = f"rebuild-{uuid.uuid4().hex}"
        with scratch_space(self.spark):
            averages = moving_averages(
                Series.of(df), self.periods, means=batched_means
            ).rows()
            self.averages.replace(unpivot_periods(averages, self.periods), load_id)
            self.counts.replace(
                month_counts(self.read_period(min(self.periods))), load_id
            )

    def add(
        self, df: DataFrame, load_id: str, deletes: DataFrame | None = None
    ) -> None:
        """Insert new, complete bars and recompute the averages whose windows include them.

        Bars in ``deletes`` are removed in the same load and must not also appear in ``df``.
        """
        self._require_finished_loads(besides=load_id)
        with scratch_space(self.spark):
            incoming = materialize(drop_incomplete(df).select(*BAR_FIELDS))
            changed = incoming if deletes is None else union_all([incoming, deletes])
            counts = self.counts.read(before=load_id, near=changed)
            months = affected_months(counts, changed, self.periods)
            stored = self._bars(
                load_id, near=months.withColumnRenamed("month", "trade_date")
            )
            revised = revised_averages(stored, months, incoming, deletes, self.periods)
            changes = unpivot_periods(revised, self.periods, **{ACTION: action_column})
            self.averages.upsert(changes.dropna(subset=ACTION), load_id)

            bar_changes = self.changes(load_id).filter(
                F.col("period") == min(self.periods)
            )
            count_delta = F.when(F.col(ACTION) == INSERTED, 1).otherwise(-1)
            self._count(
                bar_changes.filter(F.col(ACTION) != UPDATED),
                count_delta,
                counts,
                load_id,
            )

    def rebuild_range(
        self, df: DataFrame, start: date, end: date, load_id: str
    ) -> None:
        """Recompute and overwrite the dates from ``start`` to ``end`` (inclusive) using ``df``."""
        self._require_finished_loads(besides=load_id)
        with scratch_space(self.spark):
            rebuilt = materialize(averages_between(df, start, end, self.periods))
            years = F.lit(
                [date(year, 1, 1) for year in range(start.year, end.year + 1)]
            )
            near = self._pattern(min(self.periods)).withColumn(
                "trade_date", F.explode(years)
            )
            stored = self._bars(
                load_id, near, where=F.col("trade_date").between(start, end)
            )
            stale = stored.join(rebuilt, list(BAR_FIELDS), "anti").withColumn(
                ACTION, F.lit(DELETED)
            )
            changes = [
                unpivot_periods(rebuilt, self.periods).withColumn(
                    ACTION, F.lit(UPDATED)
                ),
                stale.withColumn("period", F.explode(F.lit(list(self.periods)))),
            ]
            combined = union_all([rebuilt, stored.withColumn("is_stored", F.lit(True))])
            count_delta = F.when(F.col("is_stored"), -1).otherwise(1)
            run_in_parallel(
                self.spark,
                lambda: self.averages.upsert(union_all(changes), load_id),
                lambda: self._count(
                    combined, count_delta, self.counts.read(before=load_id), load_id
                ),
            )

    def changes(self, load_id: str) -> DataFrame:
        """Return the rows written by a load, with their ``period`` and ``action``."""
        return self.averages.changes(load_id)

    def _require_finished_loads(self, besides: str) -> None:
        tables = (self.averages, self.counts)
        for load in {table.last_load() for table in tables} - {None, besides}:
            if not all(table.has(load) for table in tables):
                raise RuntimeError(
                    f"the load {load!r} stopped midway; run it again first"
                )

    def _pattern(self, period: int, symbol: str | None = None) -> DataFrame:
        """Build a partition pruning row matching all dates for a period and optional symbol."""
        if period not in self.periods:
            raise ValueError(
                f"the period must be one of {self.periods}, got {period!r}"
            )
        query = "VALUES (?, CAST(? AS STRING), CAST(NULL AS DATE)) AS t(period, symbol, trade_date)"
        return self.spark.sql(query, [period, symbol])

    def _bars(
        self, before: str, near: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Read bars from the shortest period: any has all bars, but it merges fewest revisions."""
        near = near.withColumn("period", F.lit(min(self.periods)))
        return self.averages.read(before, where, near).select(*BAR_FIELDS)

    def _count(
        self, bars: DataFrame, count_delta: Column, counts: DataFrame, load_id: str
    ) -> None:
        """Apply each bar's ``count_delta`` to ``counts`` and upsert the affected months."""
        deltas = month_counts(bars, count_delta).withColumn("is_changed", F.lit(True))
        by_month = union_all([counts, deltas]).groupBy(*MONTH_KEY)
        totals = by_month.agg(
            F.expr("sum(n_bars) AS n_bars"), F.expr("any(is_changed) AS changed")
        )
        self.counts.upsert(totals.filter("changed"), load_id)
