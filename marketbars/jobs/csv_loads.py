"""Idempotent batch loads from the CSV files in the buckets. Reruns do not create duplicates."""

from pyspark.sql import DataFrame

from marketbars.jobs.sma_tables import SmaTables
from marketbars.jobs.stock_report import StockReport
from marketbars.operators.cleaning import clean_bars, drop_incomplete
from marketbars.operators.csv_rows import parse_typed_rows
from marketbars.runtime import materialize, scratch_space
from marketbars.schema import BAR_FIELDS, BAR_SCHEMA
from marketbars.sources.buckets import Buckets
from marketbars.sources.tables import ParquetTable


def read_csv_bars(buckets: Buckets) -> DataFrame:
    """Read the complete bars from all CSV files, including duplicates."""
    return drop_incomplete(parse_typed_rows(buckets.all_pieces())).select(*BAR_FIELDS)


def backfill_sma_tables(buckets: Buckets, output: str) -> SmaTables:
    """Rebuild the moving-average tables in ``output`` from all CSV files."""
    tables = SmaTables(buckets.spark, output)
    with scratch_space(buckets.spark):
        tables.rebuild(materialize(read_csv_bars(buckets)))
    return tables


def build_stock_reports(buckets: Buckets, output: str) -> StockReport:
    """Write the cleaned bars from all CSV files and each stock's calendar report to ``output``."""
    bars_table = ParquetTable(buckets.spark, f"{output}/bars", BAR_SCHEMA)
    with scratch_space(buckets.spark):
        bars_table.replace(clean_bars(read_csv_bars(buckets)))
    report = StockReport(buckets.spark, f"{output}/report")
    report.rebuild(bars_table.read())
    return report
