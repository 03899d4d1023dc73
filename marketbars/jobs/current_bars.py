"""Maintain a table with one current bar per stock and date by upserting corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.cleaning import (
    drop_incomplete,
    deduplicate_daily,
    is_valid_symbol_length,
)
from marketbars.operators.messages import message_bars
from marketbars.schema import ARRIVAL_ORDER, BAR_SCHEMA, DAY_KEY, LOAD_ORDER, MEASURES
from marketbars.sources.tables import ACTION, INSERTED, UPDATED, ParquetTable

UNCHANGED = "unchanged"


class CurrentBars:
    """Table of the latest complete bar per stock and date, excluding symbols that are too long."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, BAR_SCHEMA, DAY_KEY)

    def start_from(self, bars: DataFrame) -> None:
        """Overwrite the table with the most recently loaded bar for each stock and date."""
        self.table.replace(_get_latest_bars(bars, LOAD_ORDER))

    def merge(self, messages: DataFrame, load: str | None = None) -> None:
        """Atomically upsert the most recently published bar for each stock and date."""
        target = self.table.read().select(*DAY_KEY, F.struct(*MEASURES).alias("stored"))
        stored = F.col("stored")
        action = F.when(stored.isNull(), INSERTED).when(
            stored != F.struct(*MEASURES), UPDATED
        )
        source = _get_latest_bars(message_bars(messages), ARRIVAL_ORDER)
        joined = source.join(target, list(DAY_KEY), "left")
        self.table.upsert(joined.withColumn(ACTION, action).dropna(subset=ACTION), load)

    def with_actions(self, load: str) -> DataFrame:
        """Return all rows, each labelled with the merge action that ``load`` applied to it."""
        actions = self.table.changes(load).select(*DAY_KEY, ACTION)
        return (
            self.table.read()
            .join(actions, list(DAY_KEY), "left")
            .fillna({ACTION: UNCHANGED})
        )


def _get_latest_bars(bars: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return deduplicate_daily(
        drop_incomplete(bars).filter(is_valid_symbol_length()), order_by
    )
