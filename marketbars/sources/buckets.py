"""List CSV files in buckets and read them in chunks of bounded size.

File listings are DataFrames throughout, so a manifest of any size is read without being collected
to the driver, and a single large file is split across many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.functions.object_keys import (
    escaped_path,
    is_csv,
    plain_path,
    split_path,
)
from marketbars.operators.csv_rows import CHUNK_BYTES
from marketbars.runtime import materialize, union_all
from marketbars.schema import FILE_KEY
from marketbars.sources import file_io, folders

TASK_BYTES = 128 << 20
# Estimated cost of opening a file, measured in bytes that could be read in the same time.
OPEN_COST_BYTES = 64 << 10


@dataclass(frozen=True)
class Buckets:
    """Access to objects stored at ``<root>/<bucket>/<object_key>``.

    ``root`` is a directory, or a bare scheme such as ``s3a://`` if files are only looked up by key.
    ``tags`` has a row ``(bucket, object_key, symbol_tag)`` for files with no symbol column;
    ``default_symbol`` is the fallback for untagged files. If ``escaped`` is set, characters that a
    file system might reject are percent-encoded in the paths.
    """

    spark: SparkSession
    root: str
    tags: DataFrame | None = None
    default_symbol: str | None = None
    escaped: bool = False
    piece_bytes: int = CHUNK_BYTES

    @classmethod
    def for_objects(cls, objects_df: DataFrame, root: str) -> Buckets:
        """Create buckets with these distinct objects' tags, escaping paths to support any key."""
        tags_df = objects_df.filter(F.col("symbol_tag").isNotNull()).select(
            *FILE_KEY, "symbol_tag"
        )
        folders.create(objects_df.sparkSession, root)
        return cls(
            objects_df.sparkSession, root, tags=materialize(tags_df), escaped=True
        )

    def upload(self, objects_df: DataFrame) -> None:
        """Write each object's ``content`` to a file. The objects must be distinct."""
        files_df = objects_df.select(self._path().alias("path"), "content")
        written_df = files_df.mapInArrow(file_io.write_files, "path STRING")
        written_df.write.format("noop").mode("append").save()

    def csv_files(self) -> DataFrame:
        """List CSV files recursively, as ``bucket``, ``object_key``, ``path`` and ``length``.

        Tasks traverse the tree in parallel, and unvisited directories are redistributed for the
        next pass. Hidden files and directories are included.
        """
        if not folders.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no folder {self.root}")
        pending_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self._prefix()).alias("path")
        )
        listings = []
        cores = self.spark.sparkContext.defaultParallelism
        while not listings or not listings[-1].filter("length IS NULL").isEmpty():
            entries_df = pending_df.mapInArrow(
                file_io.list_folders, "path STRING, length BIGINT"
            )
            listings.append(materialize(entries_df))
            pending_df = (
                listings[-1].filter("length IS NULL").repartition(cores, "path")
            )
        return self._named(union_all(listings).filter(is_csv(F.col("path"))))

    def look_up(self, manifest_df: DataFrame) -> DataFrame:
        """Like ``csv_files``, but for manifest entries only; missing files have null ``length``."""
        files_df = manifest_df.select(*FILE_KEY, self._path().alias("path"))
        return materialize(
            files_df.mapInArrow(
                file_io.add_lengths, _extend_schema(files_df, "length BIGINT")
            )
        )

    def pieces(self, files_df: DataFrame) -> DataFrame:
        """Read files in chunks, each with its file key, ``symbol_tag``, ``header`` and ``body``."""
        files_df = files_df.filter("length > 0")
        (cost_bytes,) = files_df.agg(F.sum(F.col("length") + OPEN_COST_BYTES)).first()
        num_tasks = max(
            math.ceil((cost_bytes or 0) / TASK_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        ranges_df = (
            self._tagged(files_df)
            .withColumn(
                "start",
                F.expr(f"explode(sequence(0L, length - 1, {self.piece_bytes}L))"),
            )
            .withColumn("end", F.expr(f"least(start + {self.piece_bytes}L, length)"))
            .repartition(num_tasks, "path", "start")
        )
        schema = _extend_schema(ranges_df, "header BINARY, body BINARY")
        chunks_df = ranges_df.mapInArrow(file_io.add_pieces, schema)
        return chunks_df.select(*FILE_KEY, "symbol_tag", "header", "body")

    def all_pieces(self) -> DataFrame:
        """Read all CSV files in chunks."""
        return self.pieces(self.csv_files())

    def _prefix(self) -> str:
        if self.root.endswith("://"):
            return self.root
        return folders.qualify_path(self.spark, self.root).rstrip("/") + "/"

    def _path(self) -> Column:
        build_relative_path = escaped_path if self.escaped else plain_path
        return F.concat(
            F.lit(self._prefix()), build_relative_path(*map(F.col, FILE_KEY))
        )

    def _named(self, listing_df: DataFrame) -> DataFrame:
        relative_path = F.substr("path", F.lit(len(self._prefix()) + 1))
        key_columns = dict(zip(FILE_KEY, split_path(relative_path, self.escaped)))
        return listing_df.withColumns(key_columns).select(*FILE_KEY, "path", "length")

    def _tagged(self, files_df: DataFrame) -> DataFrame:
        default_tag = F.lit(self.default_symbol).cast("string")
        if self.tags is None:
            return files_df.withColumn("symbol_tag", default_tag)
        tagged_df = files_df.join(
            self.tags.select(*FILE_KEY, "symbol_tag"), list(FILE_KEY), "left"
        )
        return tagged_df.withColumn("symbol_tag", F.coalesce("symbol_tag", default_tag))


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])
