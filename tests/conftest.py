import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketbars.runtime import SHARED_FOLDER_SETTING

pytest.register_assert_rewrite("tests.compare")

LINUX = sys.platform == "linux"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "4g")
        # Without native libraries, Hadoop spawns a process per file; vfork reduces that overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-Djdk.lang.Process.launchMechanism=VFORK" * LINUX,
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so test with one that is far from UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def setting(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, original in original_values.items():
        if original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's formatted physical plan."""

    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
