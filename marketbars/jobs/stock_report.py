"""Per-stock calendar report table, updated incrementally without rereading earlier input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.calendar_reports import (
    MEAN_COLUMNS,
    MEAN_FIELDS,
    PERIOD_FIELDS,
    PERIOD_KEY,
    TOTAL_FIELDS,
    calendar_totals,
    merge_total_aggregates,
    with_means,
)
from marketbars.operators.cleaning import is_complete
from marketbars.runtime import materialize, scratch_space, union_all
from marketbars.sources.tables import ACTION, INSERTED, UPDATED, ParquetTable

REPORT_KEY = ("symbol", *PERIOD_KEY)
REPORT_SCHEMA = f"symbol STRING, {PERIOD_FIELDS}, {MEAN_FIELDS}, {TOTAL_FIELDS}"


class StockReport:
    """Means per stock, level and period, stored with their underlying sums and counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, REPORT_SCHEMA, REPORT_KEY)

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.table.read().select(*REPORT_KEY, "n_rows", *MEAN_COLUMNS)

    def rebuild(self, df: DataFrame) -> None:
        """Recompute the report from ``df`` and overwrite the table."""
        self.table.replace(with_means(_aggregate_totals(df)))

    def add(self, df: DataFrame, load_id: str) -> None:
        """Merge ``df`` into the period aggregates, unless this load was already applied."""
        if self.table.has(load_id):
            return
        with scratch_space(self.table.spark):
            incoming = materialize(_aggregate_totals(df)).alias("new")
            join_condition = F.expr(
                " AND ".join(f"old.{key} <=> new.{key}" for key in REPORT_KEY)
            )
            existing = (
                self.table.read().alias("old").join(incoming, join_condition, "semi")
            )
            action = F.when(F.count("*") > 1, UPDATED).otherwise(INSERTED).alias(ACTION)
            merged = (
                union_all([incoming, existing])
                .groupBy(*REPORT_KEY)
                .agg(action, *merge_total_aggregates())
            )
            self.table.upsert(with_means(merged), load_id)

    def changes(self, load_id: str) -> DataFrame:
        """Return the groups inserted or updated by a load, with their new values."""
        return self.table.changes(load_id).select(
            *REPORT_KEY, ACTION, "n_rows", *MEAN_COLUMNS
        )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return calendar_totals(
        df.filter(is_complete(["symbol", "trade_date"])), by=["symbol"]
    )
