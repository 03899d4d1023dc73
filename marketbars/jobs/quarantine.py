"""Route a topic's messages to a bars table, quarantining invalid ones with their raw payload."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.messages import validate_messages
from marketbars.runtime import run_in_parallel, materialize, scratch_space
from marketbars.schema import BAR_SCHEMA
from marketbars.sources.dataset import MESSAGE_SCHEMA
from marketbars.sources.tables import ParquetTable


class RoutedMessages(NamedTuple):
    bars: ParquetTable
    quarantine: ParquetTable


def route_messages(messages: DataFrame, output_dir: str) -> RoutedMessages:
    """Write every message to exactly one of the tables ``bars`` and ``quarantine``."""
    spark = messages.sparkSession
    bars = ParquetTable(
        spark,
        f"{output_dir}/bars",
        f"message_id BIGINT, published_at TIMESTAMP, {BAR_SCHEMA}",
    )
    quarantine = ParquetTable(
        spark,
        f"{output_dir}/quarantine",
        f"{MESSAGE_SCHEMA}, reason STRING, bad_fields STRING",
    )
    is_invalid = F.col("reason").isNotNull()
    with scratch_space(spark):
        invalid_payload = F.when(is_invalid, F.col("payload"))
        validated = materialize(
            validate_messages(messages).withColumn("payload", invalid_payload)
        )
        run_in_parallel(
            spark,
            lambda: bars.replace(validated.filter(~is_invalid)),
            lambda: quarantine.replace(validated.filter(is_invalid)),
        )
    return RoutedMessages(bars, quarantine)
