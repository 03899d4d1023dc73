"""Command-line interface with one subcommand per job, each taking input and output locations."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketbars.jobs.csv_loads import (
    backfill_sma_tables,
    build_stock_reports,
    read_csv_bars,
)
from marketbars.jobs.current_bars import CurrentBars
from marketbars.jobs.database_sync import (
    DatabaseAverages,
    export_stock_table,
    import_stock_table,
    storable_averages,
)
from marketbars.jobs.file_rewrites import FileAverages
from marketbars.jobs.lookup_service import answer_requests, export_payloads
from marketbars.jobs.quarantine import route_messages
from marketbars.jobs.sma_tables import SmaTables
from marketbars.jobs.stock_report import StockReport
from marketbars.jobs.stock_table import StockTable
from marketbars.models.anomalies import BadPrintModel, with_deviations
from marketbars.models.features import trend_features
from marketbars.models.price_models import NextCloseModel, TrendAheadModel
from marketbars.models.trend_types import TrendTypes, month_ends
from marketbars.operators.messages import encode_messages
from marketbars.operators.series import Series
from marketbars.runtime import scratch_space
from marketbars.schema import PERIODS
from marketbars.sources.buckets import Buckets
from marketbars.sources.database import SETTINGS_PREFIX, Database
from marketbars.sources.dataset import (
    NOTIFICATION_SCHEMA,
    REQUEST_SCHEMA,
    UPLOAD_LOG_SCHEMA,
)
from marketbars.sources.inbox import Inbox
from marketbars.sources.topics import Topic, open_topic
from marketbars.streaming.archive import TopicArchive
from marketbars.streaming.backlog import QUEUE_SOURCE, TOPIC_SOURCE, BacklogConsumer
from marketbars.streaming.chain import SmaTableKeeper, UploadPipeline
from marketbars.streaming.clean_bars import CleanBars
from marketbars.streaming.file_feed import (
    BucketInventory,
    FileMonitor,
    FilePublisher,
    FolderWatcher,
)
from marketbars.streaming.live_averages import CrossoverAlerts, LiveAverages
from marketbars.streaming.live_lookups import LiveLookups
from marketbars.streaming.monitoring import (
    FeedHealth,
    SilentStocks,
    UploadNoticeMatcher,
)
from marketbars.streaming.online_forecast import OnlineForecast
from marketbars.streaming.serving import LatestBars, LiveCalendarReport
from marketbars.streaming.settled_averages import SettledAverages

Args = argparse.Namespace

TOPIC_CONSUMERS = {
    "archive": TopicArchive,
    "live-averages": LiveAverages,
    "crossover-alerts": CrossoverAlerts,
    "live-report": LiveCalendarReport,
    "latest-bars": LatestBars,
    "feed-health": FeedHealth,
    "silent-stocks": SilentStocks,
    "online-forecast": OnlineForecast,
}

# Maps each model kind to its class and the function that derives its features from the typed table.
MODELS = {
    "next-close": (NextCloseModel, trend_features),
    "trend-ahead": (TrendAheadModel, trend_features),
    "trend-types": (TrendTypes, lambda bars: month_ends(trend_features(bars))),
    "bad-prints": (BadPrintModel, lambda bars: with_deviations(Series.of(bars))),
}

# An option is required unless it has a default.
OPTIONS = {
    "output": {"help": "folder for the job's tables and, for a stream, its checkpoint"},
    "notices": {"help": "folder in which the notification queue's deliveries land"},
    "uploads": {"help": "folder in which the log of uploads lands"},
    "inbox-format": {
        "default": "parquet",
        "help": "file format of those folders, such as json",
    },
    "buckets": {
        "help": "folder with a subfolder per bucket, or a scheme such as s3a://"
    },
    "tags": {
        "default": None,
        "help": "Parquet table of bucket, object_key and symbol_tag",
    },
    "default-symbol": {"default": None, "help": "stock of the files that name none"},
    "topic": {
        "help": "kafka://<servers>/<name>, or a folder that stands in for a topic"
    },
    "interval": {
        "default": None,
        "help": "keep running, with a batch every '1 minute', say",
    },
    "source-option": {
        "default": [],
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
        "help": "passed to the stream's source, such as maxFilesPerTrigger 1000",
    },
    "lateness-days": {
        "default": None,
        "type": int,
        "help": "how long to wait for stragglers",
    },
    "finish": {
        "default": False,
        "action": "store_true",
        "help": "then release all that waits",
    },
    "bars": {
        "help": "Parquet table of typed bars; the models also need bar_id and loaded_at"
    },
    "tables": {"help": "folder of the moving-average tables"},
    "load": {"help": "name of this change; a repeat under the same name does nothing"},
    "load-id": {"type": int, "help": "number of this load; a repeat replaces it"},
    "first": {"type": date.fromisoformat, "help": "first date, as yyyy-mm-dd"},
    "last": {"type": date.fromisoformat, "help": "last date, included"},
    "requests": {"help": "folder of lookup requests"},
    "files": {
        "default": None,
        "help": "Parquet table of the rewritten bucket and object_key",
    },
    "queue-limit": {"type": int, "help": "notices per batch"},
    "topic-limit": {"type": int, "help": "messages per batch"},
    "to-table": {
        "default": None,
        "help": f"also keep these tables at {SETTINGS_PREFIX}url",
    },
    "symbol": {"help": "the stock's exact name"},
    "period": {"type": int, "choices": PERIODS},
    "database": {"help": "name of the database in Spark's catalog"},
    "table": {"help": f"name, or name prefix, in the database at {SETTINGS_PREFIX}url"},
    "kind": {"choices": MODELS},
    "model": {"help": "folder of the saved model"},
    "name": {"help": "a function in marketbars.plans, such as trends.sma_crossovers"},
    "data": {"help": "folder with the input tables"},
}
_STREAM_OPTIONS = ("output", "interval", "source-option")
_NOTIFICATION_OPTIONS = ("notices", "inbox-format")
_BUCKET_OPTIONS = ("buckets", "tags", "default-symbol")

_commands: dict[str, tuple[Callable, Sequence[str]]] = {}


def command(*options: str) -> Callable:
    """Register the decorated function as a subcommand with the given options."""

    def register(job: Callable) -> Callable:
        _commands[job.__name__.replace("_", "-")] = (job, options)
        return job

    return register


@command(*_NOTIFICATION_OPTIONS, *_BUCKET_OPTIONS, "topic", *_STREAM_OPTIONS)
def chain(spark: SparkSession, args: Args) -> StreamingQuery:
    """Run the whole chain from upload notices to the moving-average tables."""
    job = UploadPipeline(
        _open_buckets(spark, args), _open_topic(spark, args), args.output
    )
    return job.start(_read_notifications(spark, args), args.interval)


@command("topic", "to-table", *_STREAM_OPTIONS)
def keep_averages(spark: SparkSession, args: Args) -> StreamingQuery:
    """Keep the moving-average tables current from the topic, and optionally in a database too."""
    database = (
        DatabaseAverages(_get_database(spark), args.to_table) if args.to_table else None
    )
    updater = SmaTableKeeper(spark, args.output, database)
    return updater.start(_open_topic(spark, args).subscribe(), args.interval)


@command(*_NOTIFICATION_OPTIONS, "topic", "queue-limit", "topic-limit", "output")
def catch_up(spark: SparkSession, args: Args) -> None:
    """Process the queue and topic backlogs in fixed-size batches, tracked in a ledger."""
    notifications = Inbox(
        spark, args.notices, NOTIFICATION_SCHEMA, args.inbox_format
    ).read()
    BacklogConsumer(spark, QUEUE_SOURCE, args.output, args.queue_limit).work_off(
        notifications
    )
    BacklogConsumer(spark, TOPIC_SOURCE, args.output, args.topic_limit).work_off(
        _open_topic(spark, args).read()
    )


@command("topic", "requests", "inbox-format", "finish", *_STREAM_OPTIONS)
def serve(spark: SparkSession, args: Args) -> None:
    """Serve streaming lookup requests using the moving averages as of each request's time."""
    service = LiveLookups(spark, args.output)
    requests = _read_inbox_stream(spark, args, args.requests, REQUEST_SCHEMA)
    service.start(
        _open_topic(spark, args).subscribe(), requests, args.interval
    ).awaitTermination()
    if args.finish:
        service.finish()


@command(*_NOTIFICATION_OPTIONS, *_STREAM_OPTIONS)
def monitor(spark: SparkSession, args: Args) -> StreamingQuery:
    """Maintain a manifest of the CSV files referenced by upload notifications."""
    return FileMonitor(spark, args.output).start(
        _read_notifications(spark, args), args.interval
    )


@command(*_NOTIFICATION_OPTIONS, *_BUCKET_OPTIONS, "topic", *_STREAM_OPTIONS)
def publish(spark: SparkSession, args: Args) -> StreamingQuery:
    """Publish rows to the topic from the CSV files referenced by upload notifications."""
    publisher = FilePublisher(
        _open_buckets(spark, args), _open_topic(spark, args), args.output
    )
    return publisher.start(_read_notifications(spark, args), args.interval)


@command(*_BUCKET_OPTIONS, "topic", "output", "load")
def sweep(spark: SparkSession, args: Args) -> None:
    """Publish the CSV files missed by a stopped publish job with the same output directory."""
    FilePublisher(
        _open_buckets(spark, args), _open_topic(spark, args), args.output
    ).sweep(args.load)


@command(*_BUCKET_OPTIONS, "output", "interval")
def discover(spark: SparkSession, args: Args) -> StreamingQuery:
    """Ingest new CSV files from a directory tree without relying on notifications."""
    return FolderWatcher(_open_buckets(spark, args), args.output).start(args.interval)


@command(*_NOTIFICATION_OPTIONS, *_STREAM_OPTIONS)
def inventory(spark: SparkSession, args: Args) -> StreamingQuery:
    """Maintain an inventory of the objects in the buckets."""
    return BucketInventory(spark, args.output).start(
        _read_notifications(spark, args), args.interval
    )


@command("uploads", *_NOTIFICATION_OPTIONS, *_STREAM_OPTIONS)
def match_uploads(spark: SparkSession, args: Args) -> StreamingQuery:
    """Find uploads with no matching notification within an hour."""
    uploads = _read_inbox_stream(spark, args, args.uploads, UPLOAD_LOG_SCHEMA)
    matcher = UploadNoticeMatcher(spark, args.output)
    return matcher.start(uploads, _read_notifications(spark, args), args.interval)


@command("topic", "lateness-days", *_STREAM_OPTIONS)
def clean(spark: SparkSession, args: Args) -> StreamingQuery:
    """Deduplicate the topic's complete bars and append them to a table."""
    job = CleanBars(spark, args.output, args.lateness_days)
    return job.start(_open_topic(spark, args).subscribe(), args.interval)


@command("topic", "lateness-days", "finish", *_STREAM_OPTIONS)
def settled_averages(spark: SparkSession, args: Args) -> None:
    """Append finalized moving averages once each stock's allowed lateness has passed."""
    lateness_kwargs = (
        {} if args.lateness_days is None else {"lateness_days": args.lateness_days}
    )
    job = SettledAverages(spark, args.output, **lateness_kwargs)
    job.start(_open_topic(spark, args).subscribe(), args.interval).awaitTermination()
    if args.finish:
        job.finish()


@command(*_BUCKET_OPTIONS, "output")
def backfill(spark: SparkSession, args: Args) -> None:
    """Rebuild the moving-average tables from all CSV files."""
    backfill_sma_tables(_open_buckets(spark, args), args.output)


@command(*_BUCKET_OPTIONS, "files", "load", "output")
def rewrites(spark: SparkSession, args: Args) -> None:
    """Carry rewritten files into the moving-average tables; without --files, start from all."""
    job = FileAverages(spark, args.output)
    if args.files:
        job.apply(_open_buckets(spark, args), spark.read.parquet(args.files), args.load)
    else:
        job.rebuild(_open_buckets(spark, args))


@command(*_BUCKET_OPTIONS, "database", "output")
def store(spark: SparkSession, args: Args) -> None:
    """Load the CSV files into the typed stock table."""
    StockTable(spark, args.database, args.output).load(
        read_csv_bars(_open_buckets(spark, args))
    )


@command(*_BUCKET_OPTIONS, "output")
def stock_reports(spark: SparkSession, args: Args) -> None:
    """Build every stock's calendar report from the CSV files."""
    build_stock_reports(_open_buckets(spark, args), args.output)


@command("bars", "output", "load")
def refresh_report(spark: SparkSession, args: Args) -> None:
    """Incrementally update a stored calendar report with a new load."""
    StockReport(spark, args.output).add(spark.read.parquet(args.bars), args.load)


@command("bars", "tables", "load")
def repair(spark: SparkSession, args: Args) -> None:
    """Add a new load to the moving-average tables, repairing the history after late bars."""
    SmaTables(spark, args.tables).add(spark.read.parquet(args.bars), args.load)


@command("bars", "tables", "first", "last", "load")
def rebuild_range(spark: SparkSession, args: Args) -> None:
    """Rebuild one date range of the moving-average tables."""
    bars = spark.read.parquet(args.bars)
    SmaTables(spark, args.tables).rebuild_range(bars, args.first, args.last, args.load)


@command("topic", "output")
def merge(spark: SparkSession, args: Args) -> None:
    """Upsert the topic into a table with one current bar per stock and date."""
    CurrentBars(spark, args.output).merge(_open_topic(spark, args).read())


@command("topic", "output")
def quarantine(spark: SparkSession, args: Args) -> None:
    """Split the topic into complete bars and rejected messages."""
    route_messages(_open_topic(spark, args).read(), args.output)


@command("bars", "topic", "load")
def republish(spark: SparkSession, args: Args) -> None:
    """Publish a typed table's rows to the topic."""
    _open_topic(spark, args).publish(
        encode_messages(spark.read.parquet(args.bars)), args.load
    )


@command("tables", "symbol", "period", "output")
def lookup(spark: SparkSession, args: Args) -> None:
    """Write one stock's stored moving averages as JSON lines."""
    averages = _load_sma_tables(spark, args).lookup(args.symbol, args.period)
    averages.write.json(args.output, ignoreNullFields=False)


@command("table", "symbol", "period", "output")
def lookup_in_database(spark: SparkSession, args: Args) -> None:
    """Write one stock's moving averages from the database tables as JSON lines."""
    averages = DatabaseAverages(_get_database(spark), args.table).lookup(
        args.symbol, args.period
    )
    averages.write.json(args.output, ignoreNullFields=False)


@command("requests", "tables", "output")
def answer(spark: SparkSession, args: Args) -> None:
    """Write responses for a table of lookup requests."""
    answer_requests(
        spark.read.parquet(args.requests), _load_sma_tables(spark, args), args.output
    )


@command("bars", "output")
def payloads(spark: SparkSession, args: Args) -> None:
    """Export every stock's moving averages as JSON responses."""
    export_payloads(spark.read.parquet(args.bars), args.output)


@command("bars", "table", "first", "last", "load-id")
def averages_to_database(spark: SparkSession, args: Args) -> None:
    """Append the moving averages for a date range to three database tables."""
    tables = DatabaseAverages(_get_database(spark), args.table)
    averages = storable_averages(spark.read.parquet(args.bars))
    in_range = averages["trade_date"].between(args.first, args.last)
    tables.append(averages.filter(in_range), args.load_id)


@command("bars", "table")
def bars_to_database(spark: SparkSession, args: Args) -> None:
    """Export a typed table with a bar_id column to a database's stock table for SQL users."""
    export_stock_table(spark.read.parquet(args.bars), _get_database(spark), args.table)


@command("table", "output")
def bars_from_database(spark: SparkSession, args: Args) -> None:
    """Copy a database's stock table to Parquet."""
    import_stock_table(_get_database(spark), args.table, args.output)


@command("kind", "bars", "last", "model")
def train(spark: SparkSession, args: Args) -> None:
    """Train a model on the typed table up to a cutoff date and save it."""
    model_cls, build_features = MODELS[args.kind]
    bars = spark.read.parquet(args.bars)
    model_cls(spark, args.model).train(
        build_features(bars.filter(bars.trade_date <= args.last))
    )


@command("kind", "bars", "model", "output")
def score(spark: SparkSession, args: Args) -> None:
    """Score the typed table with a saved model."""
    model_cls, build_features = MODELS[args.kind]
    features = build_features(spark.read.parquet(args.bars))
    model_cls(spark, args.model).score(features).write.parquet(args.output)


@command("name", "data", "output")
def query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query and write its result as Parquet."""
    module_name, _, function_name = args.name.partition(".")
    query_fn = getattr(
        importlib.import_module(f"marketbars.plans.{module_name}"), function_name
    )
    query_fn(spark, args.data).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, using the existing Spark configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketbars").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"marketbars {args.command}")
    spark = builder.config("spark.ui.enabled", args.ui).getOrCreate()
    with scratch_space(spark):
        stream = args.job(spark, args)
        if stream and args.interval:
            spark.streams.awaitAnyTermination()
        elif stream:
            stream.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketbars", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web UI during the job"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(
        name: str, job: Callable, options: Sequence[str], doc_source: object
    ) -> None:
        summary = inspect.getdoc(doc_source).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job, source_option=[])
        for option in options:
            settings = OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )

    for name, (job, options) in _commands.items():
        add_command(name, job, options, doc_source=job)
    for name, consumer in TOPIC_CONSUMERS.items():
        add_command(name, _consume, ("topic", *_STREAM_OPTIONS), doc_source=consumer)
    return parser


def _consume(spark: SparkSession, args: Args) -> StreamingQuery:
    consumer = TOPIC_CONSUMERS[args.command](spark, args.output)
    return consumer.start(_open_topic(spark, args).subscribe(), args.interval)


def _read_inbox_stream(
    spark: SparkSession, args: Args, path: str, schema: str
) -> DataFrame:
    return Inbox(
        spark, path, schema, args.inbox_format, dict(args.source_option)
    ).stream()


def _read_notifications(spark: SparkSession, args: Args) -> DataFrame:
    return _read_inbox_stream(spark, args, args.notices, NOTIFICATION_SCHEMA)


def _open_topic(spark: SparkSession, args: Args) -> Topic:
    return open_topic(spark, args.topic, dict(args.source_option))


def _open_buckets(spark: SparkSession, args: Args) -> Buckets:
    tags = spark.read.parquet(args.tags) if args.tags else None
    return Buckets(spark, args.buckets, tags, args.default_symbol)


def _load_sma_tables(spark: SparkSession, args: Args) -> SmaTables:
    tables = SmaTables(spark, args.tables)
    if tables.counts.last_load() is None:
        raise SystemExit(f"there are no moving-average tables in {args.tables}")
    return tables


def _get_database(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise SystemExit(f"set {SETTINGS_PREFIX}url, and the user and password beside it")
