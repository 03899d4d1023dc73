"""Serve point-in-time moving-average lookups against the live feed.

Both streams are ordered by event time, but either may be ahead. A request stays pending until the
feed advances past its timestamp. A bar is retained until the request stream has reached both its
publish time and the publish times of 200 later bars.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.cleaning import drop_incomplete, is_complete
from marketbars.operators.joins import join_lookup
from marketbars.operators.lookups import OK, RESPONSE_SCHEMA, validate_requests
from marketbars.operators.messages import parse_messages
from marketbars.operators.point_in_time import MIN_TIME, lookup_as_of, get_latest_bars
from marketbars.runtime import (
    run_in_parallel,
    materialize,
    scratch_space,
    symbol_buckets,
    union_all,
)
from marketbars.schema import BAR_FIELDS, BAR_ORDER, BAR_SCHEMA, PERIODS
from marketbars.sources.tables import ACTION, DELETED, INSERTED, ParquetTable
from marketbars.streaming.runner import for_each_batch

_BAR_COLUMNS = list(BAR_FIELDS)
_PENDING_REQUEST_SCHEMA = (
    "request_id BIGINT, period INT, status INT, symbol STRING, time BIGINT"
)
_DATE_BUCKET_EXPR = "unix_date(trade_date) DIV 64"


class LiveLookups:
    """Append a response for every request, using the bars published as of the request time."""

    def __init__(self, spark: SparkSession, output: str):
        def make_table(name: str, schema: str, *table_args) -> ParquetTable:
            return ParquetTable(spark, f"{output}/{name}", schema, *table_args)

        self.spark = spark
        self.output = output
        self.answers = make_table("answers", RESPONSE_SCHEMA)
        self.waiting = make_table("waiting_requests", _PENDING_REQUEST_SCHEMA)
        self.clocks = make_table("clocks", "feed BIGINT, requests BIGINT")
        self.seen = make_table(
            "seen_bars", BAR_SCHEMA, _BAR_COLUMNS, {"span": _DATE_BUCKET_EXPR}
        )
        self.held = make_table(
            "held_bars",
            f"{BAR_SCHEMA}, time BIGINT",
            _BAR_COLUMNS,
            symbol_buckets(spark),
        )
        self.spent = make_table(
            "spent_counts", "symbol STRING, n_spent BIGINT", ["symbol"]
        )

    def start(
        self, messages: DataFrame, requests: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        bars = parse_messages(messages).selectExpr(
            *_BAR_COLUMNS, "unix_micros(published_at) AS time"
        )
        request_exprs = ("stockname AS symbol", "unix_micros(requested_at) AS time")
        validated_requests = validate_requests(requests).selectExpr(
            "request_id", "period", "status", *request_exprs
        )
        return for_each_batch(
            union_all([bars, validated_requests]), self._advance, self.output, interval
        )

    def finish(self, load: str = "end-of-input") -> None:
        """Respond to all pending requests. Call this after the streams have stopped permanently."""
        with scratch_space(self.spark):
            pending_requests = self.waiting.read(before=load)
            bars = materialize(self._held_for(pending_requests, load))
            self._answer(pending_requests, bars, self.spent.read(before=load), load)
            self.waiting.replace(pending_requests.filter("false"), load)

    def read(self) -> DataFrame:
        return self.answers.read()

    def _advance(self, events: DataFrame, load: str) -> None:
        events = materialize(events)
        batch_summary = materialize(_summarize_date_buckets(events))
        feed_time, request_time = self._move_clocks(batch_summary, load)
        pending_requests = self.waiting.read(before=load)
        is_ready = F.col("time") < feed_time
        requests = union_all(
            [pending_requests, events.filter("request_id IS NOT NULL")]
        )

        distinct_bars = (
            drop_incomplete(events)
            .groupBy(*_BAR_COLUMNS)
            .agg(F.min("time").alias("time"))
        )
        seen_bars = self.seen.read(
            before=load, near=batch_summary.filter("trade_date IS NOT NULL")
        )
        new_bars = distinct_bars.join(seen_bars, _BAR_COLUMNS, "anti").withColumn(
            "is_new", F.lit(True)
        )
        retained_bars = self._held_for(
            union_all([batch_summary, pending_requests.filter(is_ready)]), load
        )
        bars = materialize(union_all([new_bars, retained_bars]))
        bars = bars.withColumn("is_passed", F.col("time") <= request_time)
        count_exprs = (
            F.count("*").alias("n_bars"),
            F.count_if("is_passed").alias("n_passed"),
        )
        bar_counts = materialize(bars.groupBy("symbol").agg(*count_exprs))
        # Materialize this table first, because one of the parallel steps below writes to it.
        evicted_counts = materialize(self.spent.read(before=load))
        run_in_parallel(
            events.sparkSession,
            lambda: self._answer(
                requests.filter(is_ready), bars, evicted_counts, load, bar_counts
            ),
            lambda: self._let_go(bars, bar_counts, evicted_counts, load),
            lambda: self.seen.append(bars.filter("is_new"), load),
            lambda: self.waiting.replace(requests.filter(~is_ready), load),
        )
        self.seen.compact_if_due()

    def _move_clocks(self, batch_summary: DataFrame, load: str) -> tuple[int, int]:
        """Update and return the event-time high-water marks of the feed and request streams."""
        event_times = union_all([self.clocks.read(before=load), batch_summary])
        self.clocks.replace(
            event_times.selectExpr("max(feed) feed", "max(requests) requests"), load
        )
        high_water_marks = self.clocks.read().first()
        return tuple(MIN_TIME if time is None else time for time in high_water_marks)

    def _held_for(self, df: DataFrame, load: str) -> DataFrame:
        symbols = materialize(df.select("symbol").dropna().distinct())
        return join_lookup(
            self.held.read(before=load, near=symbols), symbols, ["symbol"], "semi"
        )

    def _answer(
        self,
        requests: DataFrame,
        bars: DataFrame,
        evicted_counts: DataFrame,
        load: str,
        bar_counts: DataFrame | None = None,
    ) -> None:
        requests = requests.select(*self.waiting.columns)
        valid_requests = requests.filter(F.col("status") == OK).drop("status")
        lookup_results = lookup_as_of(bars, valid_requests, weights=bar_counts)
        requests_with_counts = join_lookup(requests, evicted_counts, ["symbol"], "left")
        responses = requests_with_counts.join(lookup_results, "request_id", "left")
        n_rows = F.col("n_rows") + F.zeroifnull("n_spent")
        self.answers.append(responses.withColumn("n_rows", n_rows), load)

    def _let_go(
        self,
        bars: DataFrame,
        bar_counts: DataFrame,
        evicted_counts: DataFrame,
        load: str,
    ) -> None:
        """Retain bars that can still contribute to an average; evict and count the rest."""
        lookback = max(PERIODS)
        sort_key = F.struct(*BAR_ORDER)
        latest_bars = get_latest_bars(
            bars.filter("is_passed").select(*_BAR_COLUMNS), ["symbol"], lookback
        )
        cutoffs = latest_bars.filter(F.col("place") == lookback).select(
            "symbol", sort_key.alias("oldest_needed")
        )
        is_expired = F.col("is_passed") & F.coalesce(
            sort_key < F.col("oldest_needed"), F.lit(False)
        )
        bars_with_cutoff = join_lookup(
            bars.filter("time IS NOT NULL"), cutoffs, ["symbol"], "left"
        )
        changes = bars_with_cutoff.withColumn("is_spent", is_expired).filter(
            "is_spent = (is_new IS NULL)"
        )
        action = F.when(F.col("is_spent"), DELETED).otherwise(INSERTED)
        self.held.upsert(changes.withColumn(ACTION, action), load)

        totals = bar_counts.filter(F.col("n_passed") > lookback).join(
            evicted_counts, "symbol", "left"
        )
        n_evicted = F.zeroifnull("n_spent") + F.col("n_passed") - lookback
        self.spent.upsert(totals.withColumn("n_spent", n_evicted), load)


def _summarize_date_buckets(events: DataFrame) -> DataFrame:
    """Return a representative date and each stream's latest time, per symbol and date bucket."""
    return events.groupBy("symbol", F.expr(f"{_DATE_BUCKET_EXPR} AS span")).agg(
        F.min(F.when(is_complete(), F.col("trade_date"))).alias("trade_date"),
        F.expr("max(IF(request_id IS NULL, time, NULL)) AS feed"),
        F.expr("max(nvl2(request_id, time, NULL)) AS requests"),
    )
