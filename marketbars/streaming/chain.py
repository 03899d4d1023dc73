"""The main job, from the topic to the moving-average tables, and the whole chain before it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketbars.jobs.database_sync import DatabaseAverages, is_storable
from marketbars.jobs.sma_tables import SmaTables
from marketbars.operators.messages import message_bars
from marketbars.schema import BAR_FIELDS
from marketbars.sources.buckets import Buckets
from marketbars.sources.topics import Topic
from marketbars.streaming.file_feed import FilePublisher
from marketbars.streaming.runner import for_each_batch


class SmaTableKeeper:
    """Keep the moving-average tables current from the topic; a late bar takes its proper place.

    The stream has no state of its own. The tables tell which bars are repeats, so the job can
    also carry on from tables that a backfill wrote. With a ``database``, every batch's new and
    revised rows go there too, and the bars that a database cannot hold are left out of both.
    """

    def __init__(
        self, spark: SparkSession, output: str, database: DatabaseAverages | None = None
    ):
        self.output = output
        self.database = database
        self.tables = SmaTables(spark, output)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        bars = message_bars(messages).select(*BAR_FIELDS)
        bars = bars.filter(is_storable()) if self.database else bars
        return for_each_batch(bars, self._add, self.output, interval)

    def _add(self, bars: DataFrame, load: str) -> None:
        self.tables.add(bars, load)
        if self.database:
            self.database.upsert(self.tables.changes(load))

    def read(self) -> DataFrame:
        return self.tables.read()


class UploadPipeline:
    """Upload notices, listed CSV files, topic messages, clean bars, moving-average tables."""

    def __init__(self, buckets: Buckets, topic: Topic, output: str):
        self.topic = topic
        self.publisher = FilePublisher(buckets, topic, f"{output}/files")
        self.keeper = SmaTableKeeper(buckets.spark, f"{output}/averages")

    def start(
        self, notifications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the publisher and the table updater, and return the updater's query.

        Without a trigger ``interval``, the two streams run sequentially.
        """
        publisher_query = self.publisher.start(notifications, interval)
        if not interval:
            publisher_query.awaitTermination()
        return self.keeper.start(self.topic.subscribe(), interval)

    def read(self) -> DataFrame:
        return self.keeper.read()
