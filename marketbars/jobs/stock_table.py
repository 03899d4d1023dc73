"""Typed table of deduplicated bars with a surrogate key, registered in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.cleaning import clean_bars, is_valid_symbol_length
from marketbars.operators.numbering import assign_ids
from marketbars.runtime import materialize, scratch_space
from marketbars.schema import BAR_FIELDS, BAR_SCHEMA, MAX_SYMBOL_LENGTH
from marketbars.sources import folders

_STOCK_SCHEMA = "id BIGINT, " + BAR_SCHEMA.replace(
    "STRING", f"VARCHAR({MAX_SYMBOL_LENGTH})"
)


class StockTable:
    """The ``<database>.stock`` and ``<database>.stock_rejects`` tables, stored in ``folder``."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.database = database
        self.folder = folders.qualify_path(spark, folder)

    def create(self) -> None:
        """Create the database and both tables if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION ?", [self.folder]
        )
        for name, schema in (("stock", _STOCK_SCHEMA), ("stock_rejects", BAR_SCHEMA)):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({schema})"
                " USING parquet LOCATION ?",
                [f"{self.folder}/{name}"],
            )

    def read(self) -> DataFrame:
        """Return the stored bars with their ids."""
        return self.spark.table(f"{self.database}.stock")

    def rejects(self) -> DataFrame:
        """Return the bars rejected for exceeding the maximum symbol length."""
        return self.spark.table(f"{self.database}.stock_rejects")

    def load(self, df: DataFrame) -> None:
        """Insert complete bars that are not already stored. Existing bars keep their ids."""
        self.create()
        with scratch_space(self.spark):
            existing_bars = self.read().select(*BAR_FIELDS).union(self.rejects())
            new_bars = materialize(
                clean_bars(df).join(existing_bars, list(BAR_FIELDS), "anti")
            )
            (max_id,) = self.read().agg(F.max("id")).first()
            new_bars.filter(~is_valid_symbol_length()).write.insertInto(
                f"{self.database}.stock_rejects"
            )
            with_ids = assign_ids(
                new_bars.filter(is_valid_symbol_length()), start=(max_id or 0) + 1
            )
            with_ids.write.insertInto(f"{self.database}.stock")
