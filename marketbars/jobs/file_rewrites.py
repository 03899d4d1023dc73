"""Moving-average tables that follow the CSV files even when a file is rewritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.jobs.sma_tables import SmaTables
from marketbars.operators.cleaning import drop_incomplete
from marketbars.operators.csv_rows import parse_typed_rows
from marketbars.operators.joins import join_lookup
from marketbars.runtime import materialize, scratch_space, union_all
from marketbars.schema import BAR_FIELDS, BAR_SCHEMA, FILE_FIELDS, FILE_KEY
from marketbars.sources.buckets import Buckets
from marketbars.sources.tables import ACTION, DELETED, INSERTED, ParquetTable

_LINEAGE_COLUMNS = [*FILE_KEY, *BAR_FIELDS]


class FileAverages:
    """Moving-average ``tables`` in ``output``, with file-to-bar lineage tracked in ``holdings``.

    A bar remains in the tables as long as at least one file contains it.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.tables = SmaTables(spark, output)
        self.holdings = ParquetTable(
            spark,
            f"{output}/holdings",
            f"{FILE_FIELDS}, {BAR_SCHEMA}",
            key=_LINEAGE_COLUMNS,
            partition_by={"year": "year(trade_date)"},
        )

    def rebuild(self, buckets: Buckets) -> None:
        """Rebuild the lineage and moving-average tables from all CSV files."""
        with scratch_space(self.spark):
            self.holdings.replace(_extract_file_bars(buckets.all_pieces()))
        self.tables.rebuild(self.holdings.read())

    def apply(self, buckets: Buckets, files: DataFrame, load: str) -> None:
        """Reprocess ``files`` (``bucket``, ``object_key``), treating deleted files as empty."""
        with scratch_space(self.spark):
            files = materialize(files.select(*FILE_KEY).distinct())
            current = _extract_file_bars(buckets.pieces(buckets.look_up(files)))
            previous = join_lookup(
                self.holdings.read(before=load), files, FILE_KEY, "semi"
            )
            changes = materialize(_diff_file_bars(previous, current))

            # Retract a bar when its reference count (existing + inserted - deleted) drops to zero.
            deleted = (
                changes.filter(F.col(ACTION) == DELETED).select(*BAR_FIELDS).distinct()
            )
            prior_lineage = self.holdings.read(before=load, near=deleted)
            refs = union_all(
                [join_lookup(prior_lineage, deleted, BAR_FIELDS, "semi"), changes]
            )
            ref_count = F.sum(F.when(F.col(ACTION) == DELETED, -1).otherwise(1)).alias(
                "n_holders"
            )
            retracted = refs.groupBy(*BAR_FIELDS).agg(ref_count).filter("n_holders = 0")

            self.tables.add(
                changes.filter(F.col(ACTION) == INSERTED), load, materialize(retracted)
            )
            self.holdings.upsert(changes, load)


def _extract_file_bars(chunks: DataFrame) -> DataFrame:
    return (
        drop_incomplete(parse_typed_rows(chunks)).select(*_LINEAGE_COLUMNS).distinct()
    )


def _diff_file_bars(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return lineage rows found in only one snapshot, with an insert or delete ``action``."""
    tagged = (
        previous.withColumn(ACTION, F.lit(DELETED)),
        current.withColumn(ACTION, F.lit(INSERTED)),
    )
    net_action = F.when(F.count("*") == 1, F.max(ACTION)).alias(ACTION)
    return (
        union_all(tagged)
        .groupBy(*_LINEAGE_COLUMNS)
        .agg(net_action)
        .dropna(subset=ACTION)
    )
