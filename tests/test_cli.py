"""End-to-end CLI tests, from local input directories to output tables."""

import json
import uuid

import pytest

from marketbars.cli import TOPIC_CONSUMERS, main
from marketbars.sources.topics import FolderTopic
from tests.made_up import START, bar, bar_frame, body, csv_file, message_frame, record

BARS = [bar("A", close, close) for close in range(1, 22)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory.

    The directory contains a bucket, a notification and a bar table.
    """
    (tmp_path / "buckets/prices/2024").mkdir(parents=True)
    (tmp_path / "buckets/prices/2024/a b.csv").write_bytes(csv_file(BARS))
    notification = {
        "notice_id": "n",
        "sent_at": START.isoformat(),
        "body": body(record("2024/a b.csv")),
    }
    (tmp_path / "notices").mkdir()
    (tmp_path / "notices/1.json").write_text(json.dumps(notification))
    bars_df = bar_frame(spark, [*BARS, bar("A", 0, 42)]).selectExpr(
        "*", "bigint(close) AS bar_id"
    )
    bars_df.write.parquet(str(tmp_path / "bars"))
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_end_to_end_from_notifications_to_lookup(spark, tmp_path, run):
    options = "--notices @notices --inbox-format json --buckets @buckets --topic @topic --output @out"
    run(f"chain {options}")
    run(f"chain {options}")
    run("repair --bars @bars --tables @out/averages --load late")
    run("lookup --tables @out/averages --symbol A --period 20 --output @answer")
    rows = spark.read.json(str(tmp_path / "answer")).orderBy("trade_date").collect()
    assert [row.close_sma for row in rows] == [None] * 19 + [11.6, 10.5, 11.5]


@pytest.mark.parametrize(
    "command",
    [
        "monitor --notices @notices --inbox-format json --source-option maxFilesPerTrigger 10",
        "publish --notices @notices --inbox-format json --buckets @buckets --topic @out/topic",
        "inventory --notices @notices --inbox-format json",
        "match-uploads --uploads @uploads --notices @notices --inbox-format json",
        "sweep --buckets @buckets --topic @out/topic --load first",
        "discover --buckets @buckets",
        "stock-reports --buckets @buckets",
        f"store --buckets @buckets --database market_{uuid.uuid4().hex}",
        "refresh-report --bars @bars --load first",
        "payloads --bars @bars",
        "merge --topic @topic",
        "quarantine --topic @topic",
        "clean --topic @topic --lateness-days 2",
        "settled-averages --topic @topic --finish",
        "keep-averages --topic @topic",
        "rewrites --buckets @buckets --load first",
        "serve --topic @topic --requests @requests --finish",
        "catch-up --notices @notices --inbox-format json --topic @topic"
        " --queue-limit 10 --topic-limit 15",
        *(f"{name} --topic @topic" for name in TOPIC_CONSUMERS),
    ],
    ids=lambda command: command.split()[0],
)
def test_job_writes_table_or_commits_batch(spark, tmp_path, run, command):
    FolderTopic(spark, str(tmp_path / "topic")).publish(message_frame(spark, BARS))
    run(f"{command} --output @out")
    assert [
        *tmp_path.glob("out/**/_SUCCESS"),
        *tmp_path.glob("out/checkpoint/commits/0"),
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("discover", "raw_rows"),
        ("backfill", "averages"),
        (f"store --database market_{uuid.uuid4().hex}", ""),
        ("stock-reports", "bars"),
        ("sweep --topic @topic --load first", "recovered"),
    ],
    ids=lambda value: value.split(" ")[0],
)
def test_reads_paths_with_underscore_or_dot_prefix(
    spark, tmp_path, run, command, table
):
    object_keys = ["ok.csv", "_x.csv", "_inbox/y.csv", ".z/q.csv"]
    for key in object_keys:
        (tmp_path / "plain/b" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "plain/b" / key).write_bytes(csv_file([bar(key, 0, 1)]))
    run(f"{command} --buckets @plain --output @out")
    reader = spark.read.schema("symbol STRING, object_key STRING")
    rows = reader.parquet(f"{tmp_path}/out/{table}", recursiveFileLookup=True).collect()
    assert {row.symbol or row.object_key for row in rows} == set(object_keys)


def test_republish_is_idempotent_for_same_load_name(spark, tmp_path, run):
    for _ in range(2):
        run("republish --bars @bars --topic @topic --load replay")
    assert FolderTopic(spark, str(tmp_path / "topic")).read().count() == 22


def test_lookup_fails_when_tables_are_missing(run):
    with pytest.raises(SystemExit, match="no moving-average tables"):
        run("lookup --tables @nowhere --symbol A --period 20 --output @answer")


def test_runs_predefined_query(spark, tmp_path, run, sample_dir):
    run(f"query --name reports.avg_yearly --data {sample_dir} --output @out")
    assert "avg_close" in spark.read.parquet(str(tmp_path / "out")).columns
