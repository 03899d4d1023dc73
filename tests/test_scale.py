"""Tests for the query plans and hot-key handling that keep jobs parallel on large, skewed data."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketbars.jobs.sma_tables import SmaTables
from marketbars.operators import comovement, series, sketches
from marketbars.operators.comovement import SearchConfig
from marketbars.operators.components import find_connected_components
from marketbars.operators.joins import join_lookup
from marketbars.operators.messages import message_bars
from marketbars.operators.moving_averages import moving_averages
from marketbars.plans import reports
from marketbars.plans.common import read_topic_messages
from marketbars.runtime import GROUP_ROWS_SETTING
from marketbars.streaming.repeats import (
    deduplicate_chunks_and_flag_first,
    deduplicate_within_chunks,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import bar, bar_frame, frame


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_union_all_report_scans_input_once(spark, sample_dir, plan_of):
    assert steps(plan_of(reports.avg_union_all(spark, sample_dir)), "Scan") == 1


def test_messages_are_parsed_once_without_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(message_bars(read_topic_messages(spark, sample_dir)))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_lookup_filter_is_pushed_down_to_scan(spark, folder, plan_of):
    tables = SmaTables(spark, folder)
    tables.rebuild(bar_frame(spark, [bar("A", 0, 1)]))
    assert "EqualTo(symbol,A)" in plan_of(tables.lookup("A", 50))


@pytest.mark.parametrize("listed_symbols", [1000, 0])
def test_window_partition_size_is_bounded_even_when_all_bars_share_a_date(
    spark, setting, monkeypatch, listed_symbols
):
    setting(GROUP_ROWS_SETTING, 500)
    monkeypatch.setattr(series, "MAX_LISTED_SYMBOLS", listed_symbols)
    bars = [bar("BUSY", 0, close) for close in range(1, 5001)] + [
        bar("CALM", 0, 1),
        bar("A", 0, 1),
    ]

    def add_partition_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("together", F.count("*").over(unbounded_window))

    windowed_df = (
        series.Series.of(bar_frame(spark, bars))
        .numbered("bar_no")
        .slide(add_partition_size, 20)
        .rows()
    )
    result = windowed_df.selectExpr(
        "count(*)", "count_if(bar_no = close)", "max(together) <= 500"
    ).first()
    assert result == (5002, 5002, True)


def test_highly_compressible_history_blocks_stay_in_separate_partitions(spark):
    single_bar_df = bar_frame(spark, [bar("BUSY", 0, 1)])
    bars_df = single_bar_df.withColumn(
        "volume", F.expr("explode(sequence(1L, 300000L))")
    )
    sma_df = moving_averages(series.Series.of(bars_df), [20], ["close"]).rows()
    partition_sizes = (
        sma_df.groupBy(F.spark_partition_id()).agg(F.count("close_sma_20")).collect()
    )
    assert max(n_rows for _, n_rows in partition_sizes) < 75_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, setting, how):
    setting(GROUP_ROWS_SETTING, 100)
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(0, 40, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, max_broadcast_bytes=0)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, setting):
    setting(GROUP_ROWS_SETTING, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(6000).selectExpr("id", "0L AS key")
    joined_df = join_lookup(
        skewed_df, spark.range(5).toDF("key"), ["key"], max_broadcast_bytes=0
    )
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 2000
    )


def test_rows_are_deduplicated_map_side_before_stateful_shuffle(spark):
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "id % 2 AS key", "-id AS arrival"
    )
    deduplicated_rows = deduplicate_within_chunks(df, ["key"], ["arrival"]).collect()
    assert sorted(deduplicated_rows) == [
        (0, -39_998),
        (0, -19_998),
        (1, -39_999),
        (1, -19_999),
    ]


def test_skewed_symbol_sends_one_row_per_date_and_partition_to_state(spark):
    bars_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id % 3 day", "id DIV 6 close", "-id at"
    )
    flagged_df = deduplicate_chunks_and_flag_first(
        bars_df, ["day", "close"], ["at"], group=["day"]
    )
    assert flagged_df.count() == 30_000
    first_row_ids = {-row.at for row in flagged_df.filter("is_first").collect()}
    assert first_row_ids == {29_997, 29_998, 29_999, 59_997, 59_998, 59_999}


def test_deduplication_flushes_large_partition_in_chunks_and_keeps_first_rows(spark):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "id * (id % 2) key", "0 day", "-id at"
    )
    flagged_df = deduplicate_chunks_and_flag_first(df, ["key"], ["at"], group=["day"])
    count_exprs = ("count_if(key > 0)", "count_if(key = 0)", "count_if(is_first)")
    min_arrival_exprs = ("min(IF(key = 0, at, NULL))", "min(IF(is_first, at, NULL))")
    n_unique, n_duplicates, n_chunks, *min_arrivals = flagged_df.selectExpr(
        *count_exprs, *min_arrival_exprs
    ).first()
    assert (n_unique, *min_arrivals) == (200_000, -399_998, -399_999)
    assert 4 <= n_duplicates == n_chunks <= 8


def test_connected_components_resolve_long_chain(spark):
    nodes = np.random.default_rng(0).permutation(200).tolist()
    edges = [(1, max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(2, 9, 5)]
    components_df = find_connected_components(
        frame(spark, edges, "year INT, node INT, root INT"), ["year"]
    )
    assert_same_rows(
        components_df, [(1, node, 0) for node in range(1, 200)] + [(2, 9, 5)]
    )


@pytest.fixture(scope="module")
def crowded_market() -> dict:
    """Return a unit vector per stock: a third in one correlated cluster, the rest in short chains."""
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(366) + 0.3 * rng.standard_normal((200, 366))
    drifts = 0.47 * rng.standard_normal((100, 4, 366)).cumsum(axis=1)
    chains = rng.standard_normal((100, 1, 366)) + drifts
    vectors = rng.permutation(np.vstack([cluster, chains.reshape(-1, 366)]))
    return {
        (2024, f"S{n}"): vector / np.linalg.norm(vector)
        for n, vector in enumerate(vectors)
    }


@pytest.mark.parametrize("bits", [0, 3], ids=["tiles", "hyperplanes"])
def test_similarity_search_matches_brute_force_across_tiles(
    spark, monkeypatch, crowded_market, bits
):
    monkeypatch.setattr(SearchConfig, "cheapest_bits", lambda self, n_stocks: bits)
    rows = [
        (*stock_key, list(range(1, 367)), vector)
        for stock_key, vector in crowded_market.items()
    ]
    schema = "year INT, symbol STRING, days ARRAY<SMALLINT>, moves ARRAY<DOUBLE>"
    stocks_df = frame(spark, rows, schema)
    search_config = SearchConfig(miss_rate=1e-9, chunk_size=100)
    pairs_df = comovement.find_similar_stock_pairs(stocks_df, search_config)
    groups_df = comovement.find_comovement_groups(stocks_df, search_config)
    assert_same_rows(pairs_df, brute_force.similar_pairs(crowded_market))
    assert_same_rows(groups_df, brute_force.similarity_clusters(crowded_market))


def test_search_method_is_independent_of_input_size_and_buckets_are_bounded():
    exact = comovement.EXACT_SEARCH
    approximate = comovement.HIGH_RECALL_SEARCH
    for n_stocks in (10, 5_000, 10**6, 10**9):
        assert exact.cheapest_bits(n_stocks) == 0 < approximate.cheapest_bits(n_stocks)
        assert (
            n_stocks / 2 ** approximate.cheapest_bits(n_stocks)
            <= approximate.chunk_size
        )


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    bars_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS symbol",
        "date_add(DATE '2024-01-01', int(id % 3) * 7) AS trade_date",
        "double(id) AS close",
        "id AS volume",
    )
    active_estimates = (
        sketches.estimate_active_stocks(bars_df).filter("level = 'YEARLY'").first()
    )
    assert active_estimates[-2:] == pytest.approx((200_000, 600_000), rel=0.03)
    with_duplicates_df = sketches.estimate_active_stocks(
        bars_df.union(bars_df).repartition(5)
    ).filter("level = 'YEARLY'")
    assert with_duplicates_df.first()[-2:] == active_estimates[-2:]
    quantiles = (
        sketches.estimate_calendar_quantiles(bars_df).filter("level = 'YEARLY'").first()
    )
    assert quantiles[-4:] == pytest.approx((300_000, 570_000) * 2, abs=6_000)

    symbol_expr = "CASE WHEN id % 100 = 0 THEN 'HEAVY' WHEN id % 250 = 1 THEN 'LIGHT' ELSE string(id) END"
    requests_df = spark.range(600_000).selectExpr(
        "20 AS period", f"{symbol_expr} AS stockname"
    )
    (heavy_hitter,) = sketches.find_heavy_hitters(requests_df).collect()
    assert (heavy_hitter.stockname, heavy_hitter.approx_requests) == (
        "HEAVY",
        pytest.approx(6_000, abs=600),
    )
