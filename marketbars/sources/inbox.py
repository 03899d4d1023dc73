"""Landing directories for continuously arriving data files, such as queue notifications."""

import re
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketbars.operators.numbering import number_rows
from marketbars.sources import folders
from marketbars.sources.journal import validate_load_name

FILES_PER_BATCH = 1_000


def stream_options(overrides: Mapping[str, object]) -> dict[str, object]:
    """Return file stream options that limit the micro-batch size, with ``overrides`` applied.

    By default Spark would process the entire backlog in one batch, skip files that are a week older
    than the newest, and stop tracking processed files after a week.
    """
    has_rate_limit = any(key.lower().endswith("pertrigger") for key in overrides)
    rate_limit = {} if has_rate_limit else {"maxFilesPerTrigger": FILES_PER_BATCH}
    return {"maxFileAge": "36500d", **rate_limit, **overrides}


@dataclass(frozen=True)
class Inbox:
    """A directory of ``file_format`` files with a DDL ``schema`` and file source ``options``."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def deliver(self, df: DataFrame) -> None:
        """Append rows as new files."""
        df.write.format(self.file_format).mode("append").save(self.path)

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        return self.spark.read.load(self.path, self.file_format, self.schema)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each file once."""
        folders.create(self.spark, self.path)
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        return reader.options(**stream_options(self.options)).load(self.path)


@dataclass(frozen=True)
class OrderedInbox:
    """Parquet files streamed in load order, and by the ``order`` columns within each load.

    Spark processes files by modification time. Each load is therefore range-partitioned into a
    staging directory, given ascending modification times, and committed with a single rename.
    This requires a file system with atomic directory renames, and one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    order: Sequence[str]

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return bool(
            folders.glob_paths(self.spark, self._loads, f"*.{validate_load_name(load)}")
        )

    def is_unused(self) -> bool:
        """Return True if no load has been committed yet."""
        return folders.find_last_filename(self.spark, self._loads, "*.*") is None

    def deliver(
        self, df: DataFrame, load: str | None = None, is_sorted: bool = False
    ) -> None:
        """Write rows unless the named load already exists. ``is_sorted`` skips the shuffle."""
        if load is None or not self.has(load):
            if not is_sorted:
                parallelism = self.spark.sparkContext.defaultParallelism
                df = df.repartitionByRange(
                    max(df.rdd.getNumPartitions(), parallelism), *self.order
                )
            self._land(df.write, load)

    def deliver_batches(
        self, df: DataFrame, load: str, batch_size: int, n_files: int
    ) -> None:
        """Like ``deliver``, but write each batch of ``batch_size`` rows as ``n_files`` files."""
        if not 0 < n_files <= batch_size:
            raise ValueError(f"{batch_size} rows cannot fill {n_files} files")
        if not self.has(load):
            numbered_df = number_rows(df, self.order, "_position", start=0)
            file_index_expr = f"_position * {n_files} DIV {batch_size} AS file"
            output_df = numbered_df.selectExpr(*df.columns, file_index_expr)
            self._land(
                output_df.repartition(n_files, "file").write.partitionBy("file"), load
            )

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        folders.create(self.spark, self._loads)
        return self.spark.read.schema(self.schema).parquet(
            self._loads, recursiveFileLookup=True
        )

    def stream(self, **options: object) -> DataFrame:
        """Return a streaming DataFrame that preserves row order across micro-batches."""
        folders.create(self.spark, self._loads)
        reader = self.spark.readStream.schema(self.schema).options(
            **stream_options(options)
        )
        return reader.parquet(self._loads, recursiveFileLookup=True)

    @property
    def _loads(self) -> str:
        return f"{self.path}/loads"

    def _land(self, writer: DataFrameWriter, load: str | None) -> None:
        staging = f"{self.path}/drafts/{uuid.uuid4().hex}"
        writer.option("maxRecordsPerFile", 0).parquet(staging)
        files = folders.glob_paths(self.spark, staging, "{part-*,file=*/part-*}")
        files.sort(
            key=lambda file: int(
                re.search(r"\d+", file.rpartition(staging[-32:])[2])[0]
            )
        )
        # Each load directory is named after the modification time of its last file.
        latest_load = folders.find_last_filename(self.spark, self._loads, "*.*") or "0"
        start = max(time.time_ns() // 10**6, int(latest_load.partition(".")[0]) + 1)
        for millis, file in enumerate(files, start + 1):
            folders.set_modification_time(self.spark, file, millis)
        folders.create(self.spark, self._loads)
        folders.rename(
            self.spark, staging, f"{self._loads}/{start + len(files):015}.{load or ''}"
        )
