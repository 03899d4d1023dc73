"""A Parquet table with idempotent writes: a named load is skipped if it is already committed.

This makes it safe to rerun a job or replay a micro-batch. Each load is written to its own
directory and committed by a journal entry. Partial loads stay invisible, and files are never
modified or deleted, so writes do not affect concurrent readers.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.runtime import default_settings, empty_dataframe, union_all
from marketbars.sources import folders
from marketbars.sources.journal import Journal

log = logging.getLogger(__name__)

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

COMPACTION_INTERVAL = 16
# At or above this size, reads avoid shuffling unchanged rows, provided the changed rows are a small
# fraction of the total and their key hashes are few enough to broadcast.
MIN_SIFTED_BYTES = 64 << 20
MAX_SIFTED_SHARE = 0.05
MAX_FILTER_KEYS = 2_000_000
_VERSION = "_version"
_REVISES = "revises"
_REVISIONS = f"/{_REVISES}=true"
# Listing up to this many directories on the driver is faster than launching a Spark job.
_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": 512}

# Maps each partition to the load directories that contain its rows, oldest first.
PartitionLoads = dict[str, list[str]]


class ParquetTable:
    """A table at ``path`` with a DDL ``schema``; ``key`` is required only for upserts.

    ``partition_by`` maps partition columns to integer SQL expressions over the key. An existing
    table keeps its partitioning until it is overwritten. Write methods return False if the named
    load is already committed; unnamed loads are always written. Only one writer at a time is
    supported. ``options`` are passed to Spark's Parquet writer. With ``revisions_apart``, upserts
    write updates and deletes to separate files, so readers can find them without scanning inserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Mapping[str, str] | None = None,
        options: Mapping[str, object] | None = None,
        revisions_apart: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition_by = dict(partition_by or {})
        self.options = dict(options or {})
        self.revisions_apart = revisions_apart
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.journal = Journal(spark, f"{path}/_journal")

    def append(self, df: DataFrame, load: str | None = None) -> bool:
        """Append rows to the table."""
        return self._write(df.selectExpr(*self.columns), "append", load)

    def replace(self, df: DataFrame, load: str | None = None) -> bool:
        """Overwrite the table with ``df``."""
        return self._write(df.selectExpr(*self.columns), "replace", load, {})

    def upsert(self, df: DataFrame, load: str | None = None) -> bool:
        """Upsert ``df``, replacing existing rows with matching keys.

        An optional ``action`` column marks a row as deleted, or as inserted if its key is known
        to be new, which lets readers skip the lookup for an earlier version.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        action_expr = ACTION if ACTION in df.columns else f"'{UPDATED}' AS {ACTION}"
        written = self._write(df.selectExpr(*self.columns, action_expr), "upsert", load)
        self.compact_if_due()
        return written

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self.journal.find(load) is not None

    def last_load(self) -> str | None:
        """Return the name of the latest named load, or None if there is none."""
        names = (
            self.journal.entry(v)["name"] for v in reversed(range(len(self.journal)))
        )
        return next(filter(None, names), None)

    def read(
        self,
        before: str | None = None,
        where: Column | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the load ``before`` if that load exists.

        ``where`` is a key predicate applied to every scan. ``near`` prunes the read to the
        partitions that its rows map to; a null partition value acts as a wildcard.
        """
        snapshot = self._live_pieces(before)
        if near is not None and snapshot and (layout := self._layout()):
            segment_exprs = (
                f"concat('{name}=', {expr})" for name, expr in layout.items()
            )
            targets = set(
                map(tuple, near.selectExpr(*segment_exprs).distinct().collect())
            )
            patterns = {
                p: product(*((segment, None) for segment in p.split("/")))
                for p in snapshot
            }
            snapshot = {
                p: snapshot[p] for p in snapshot if not targets.isdisjoint(patterns[p])
            }
        return self._merged(snapshot, where).selectExpr(*self.columns)

    def changes(self, load: str) -> DataFrame:
        """Return the rows written by one load, including the ``action`` for upserts."""
        version = self.journal.find(load)
        partition_loads = (
            {} if version is None else {"": [self.journal.entry(version)["folder"]]}
        )
        return self._scan(partition_loads).selectExpr(*self.columns, ACTION)

    def compact_if_due(self) -> None:
        """Compact the newer loads in each partition with more than ``COMPACTION_INTERVAL`` loads.

        To limit write amplification, a load is included only once later ones total 25% of its size.
        """
        kept, full, partial = self._live_pieces(), {}, {}
        for p, loads in kept.items():
            if len(loads) > COMPACTION_INTERVAL:
                sizes = [
                    folders.size_in_bytes(self.spark, f"{self.path}/{d}/{p}")
                    for d in loads
                ]
                eligible = (
                    i for i, size in enumerate(sizes) if size <= 4 * sum(sizes[i + 1 :])
                )
                start = next(eligible, 0)
                kept[p], (partial if start else full)[p] = loads[:start], loads[start:]
        if full or partial:
            merged_df = self._merged(full).withColumn(ACTION, F.lit(INSERTED))
            mode = "upsert" if _get_upsert_loads(partial) else "append"
            self._write(merged_df.unionByName(self._scan(partial)), mode, None, kept)

    def superseded_folders(self) -> list[str]:
        """Return directories that a retention job can delete, even if the last load is replayed."""
        latest = self.last_load()
        required = {
            load
            for loads in self._live_pieces(before=latest).values()
            for load in loads
        }
        earlier_versions = range(
            self.journal.find(latest) if latest else len(self.journal)
        )
        load_dirs = (
            self.journal.entry(version)["folder"] for version in earlier_versions
        )
        paths = (f"{self.path}/{load}" for load in load_dirs if load not in required)
        return [path for path in paths if folders.exists(self.spark, path)]

    def _write(
        self,
        df: DataFrame,
        mode: str,
        load: str | None,
        kept: PartitionLoads | None = None,
    ) -> bool:
        """Write and commit a load. If given, ``kept`` lists the only earlier loads to retain."""
        if load is not None and self.has(load):
            log.info("%s already has the load %s", self.path, load)
            return False
        version = len(self.journal)
        layout = self.partition_by if mode == "replace" else self._layout()
        load_dir = f"{version:010}.{mode}.{load or ''}.{uuid.uuid4().hex}"
        split_revisions = self.revisions_apart and mode == "upsert"
        levels = layout | (
            {_REVISES: f"{ACTION} != '{INSERTED}'"} if split_revisions else {}
        )
        if levels:
            output_df = df.selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in levels.items())
            )
            df = output_df.sortWithinPartitions(*levels, *self.key)
        if _VERSION not in df.columns:
            df = df.withColumn(_VERSION, F.lit(version).cast("bigint"))
        writer = df.write.options(**self.options)
        writer.parquet(f"{self.path}/{load_dir}", partitionBy=list(levels))

        paths = folders.glob_paths(
            self.spark, f"{self.path}/{load_dir}", "*=*/" * len(levels)
        )
        leaves = [path.partition(load_dir)[2].strip("/") for path in paths]
        partitions = (
            sorted({p.rpartition("/")[0] for p in leaves})
            if split_revisions
            else leaves
        )
        metadata = {"folder": load_dir, "layout": layout, "partitions": partitions}
        if split_revisions:
            revision_dirs = (p for p in leaves if f"/{p}".endswith(_REVISIONS))
            metadata["revised"] = [p.rpartition("/")[0] for p in revision_dirs]
        self.journal.add(version, {"name": load, **metadata, "kept": kept})
        log.info(
            "%s is at version %d after the %s %s", self.path, version, mode, load or ""
        )
        return True

    def _layout(self) -> dict[str, str]:
        n_loads = len(self.journal)
        return (
            self.journal.entry(n_loads - 1)["layout"] if n_loads else self.partition_by
        )

    def _live_pieces(self, before: str | None = None) -> PartitionLoads:
        """Build a snapshot by reading the journal back to the latest entry with ``kept`` set."""
        end = None if before is None else self.journal.find(before)
        newest_first = defaultdict(list)
        for version in reversed(range(len(self.journal) if end is None else end)):
            entry = self.journal.entry(version)
            for partition in entry["partitions"]:
                newest_first[partition].append(entry["folder"])
            if entry["kept"] is not None:
                for partition, loads in entry["kept"].items():
                    newest_first[partition] += reversed(loads)
                break
        return {partition: loads[::-1] for partition, loads in newest_first.items()}

    def _merged(
        self, snapshot: PartitionLoads, where: Column | None = None
    ) -> DataFrame:
        full_scan = where is None
        where = F.lit(True) if where is None else where
        revisions = self._revisions(snapshot)
        revised = {p.removesuffix(_REVISIONS) for p in revisions}
        # Partitions without revisions bypass the merge, unless a filter already makes it cheap.
        unrevised = {
            p: snapshot[p]
            for p in snapshot
            if full_scan and revised and p not in revised
        }
        df = self._scan(
            {p: snapshot[p] for p in snapshot if p not in unrevised}
        ).filter(where)
        if revisions:
            changes_df = self._scan(revisions).filter(
                where & (F.col(ACTION) != INSERTED)
            )
            latest_versions_df = changes_df.groupBy(*self.key).agg(
                F.max(_VERSION).alias(_VERSION)
            )
            keys_match = " AND ".join(f"old.{key} <=> new.{key}" for key in self.key)
            is_stale = F.expr(f"{keys_match} AND old.{_VERSION} < new.{_VERSION}")
            unchanged_dfs = [self._scan(unrevised)] if unrevised else []
            if (
                full_scan
                and self._is_large(snapshot)
                and _is_small_changeset(changes_df, among=[df, *unchanged_dfs])
            ):
                key_hash = F.xxhash64(*self.key)
                hashes_df = F.broadcast(changes_df.select(key_hash.alias("_digest")))
                unchanged_dfs.append(
                    df.join(hashes_df, key_hash == F.col("_digest"), "anti")
                )
                df = df.join(hashes_df, key_hash == F.col("_digest"), "semi")
            current_df = df.alias("old").join(
                latest_versions_df.alias("new"), is_stale, "anti"
            )
            df = union_all([*unchanged_dfs, current_df])
        return df.filter(~F.col(ACTION).eqNullSafe(DELETED))

    def _revisions(self, snapshot: PartitionLoads) -> PartitionLoads:
        """Return the loads that may supersede earlier rows, by partition or its subdirectory."""
        upserts = _get_upsert_loads({p: loads[1:] for p, loads in snapshot.items()})
        result = {}
        for load in sorted({load for loads in upserts.values() for load in loads}):
            entry = self.journal.entry(int(load.partition(".")[0]))
            subdir = _REVISIONS if "revised" in entry else ""
            for partition in entry.get("revised", entry["partitions"]):
                if load in upserts.get(partition, ()):
                    result.setdefault(partition + subdir, []).append(load)
        return result

    def _is_large(self, snapshot: PartitionLoads) -> bool:
        loads = {load for loads in snapshot.values() for load in loads}
        sizes = (
            folders.size_in_bytes(self.spark, f"{self.path}/{load}") for load in loads
        )
        return any(total_bytes >= MIN_SIFTED_BYTES for total_bytes in accumulate(sizes))

    def _scan(self, partitions: PartitionLoads) -> DataFrame:
        schema = f"{self.schema}, {ACTION} STRING, {_VERSION} BIGINT"
        paths = [
            f"{self.path}/{load}/{p}"
            for p, loads in partitions.items()
            for load in loads
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        with default_settings(self.spark, _LISTING_CONF):
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )


def _is_small_changeset(changes_df: DataFrame, among: Sequence[DataFrame]) -> bool:
    count = changes_df.count()
    totals = accumulate(df.count() for df in among)
    return count <= MAX_FILTER_KEYS and any(
        count <= MAX_SIFTED_SHARE * total for total in totals
    )


def _get_upsert_loads(partitions: PartitionLoads) -> PartitionLoads:
    upserts = {
        p: [d for d in loads if d.split(".")[1] == "upsert"]
        for p, loads in partitions.items()
    }
    return {p: loads for p, loads in upserts.items() if loads}
