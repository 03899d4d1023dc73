"""Executor-side file I/O: list files, get their sizes, read byte ranges and write files.

Spark's file sources take their paths from the driver and cannot repeat a file's header for
each split. These functions take paths from the rows of a DataFrame via ``mapInArrow``.
"""

import io
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

BATCH_BYTES = 16 << 20
FOLDERS_PER_TASK = 1_000

_LOCATION = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class _FileSystemCache(dict):
    """A per-task cache of file system connections, keyed by root URI."""

    def __missing__(self, root_uri: str) -> tuple[fs.FileSystem, str]:
        self[root_uri] = fs.FileSystem.from_uri(root_uri)
        return self[root_uri]

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _LOCATION.fullmatch(uri).groups("")
        file_system, root = self[f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"]
        return file_system, root.rstrip("/") + path


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively list the ``path`` and ``length`` of files. Input paths must end in a slash.

    Each task visits a limited number of subdirectories and returns the rest with a null length.
    """
    fs_cache = _FileSystemCache()
    schema = pa.schema({"path": pa.string(), "length": pa.int64()})
    for batch in batches:
        pending = deque(batch["path"].to_pylist())
        for _ in range(len(pending) + FOLDERS_PER_TASK):
            if not pending:
                break
            file_system, path = fs_cache.locate(folder := pending.popleft())
            infos = file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            pending += (
                f"{folder}{f.base_name}/"
                for f in infos
                if f.type == fs.FileType.Directory
            )
            if sizes := {
                folder + file.base_name: file.size for file in infos if file.is_file
            }:
                yield pa.record_batch([list(sizes), list(sizes.values())], schema)
        yield pa.record_batch([list(pending), [None] * len(pending)], schema)


def add_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ``length`` in bytes of the file at each ``path``, or null if it does not exist."""
    fs_cache = _FileSystemCache()

    def get_file_size(uri: str | None) -> int | None:
        if uri is None:
            return None
        file_system, path = fs_cache.locate(uri)
        info = file_system.get_file_info(path)
        return info.size if info.is_file else None

    for batch in batches:
        sizes = [get_file_size(uri) for uri in batch["path"].to_pylist()]
        yield batch.append_column("length", pa.array(sizes, pa.int64()))


def add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each split's file ``header`` line and ``body``, the lines starting in ``[start, end)``."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        headers, bodies, buffered_bytes = [], [], 0
        for count, split in enumerate(
            batch.select(["path", "start", "end"]).to_pylist(), 1
        ):
            file_system, path = fs_cache.locate(split["path"])
            with io.BufferedReader(file_system.open_input_file(path)) as file:
                headers.append(file.readline())
                bodies.append(_read_lines_in_range(file, split["start"], split["end"]))
            buffered_bytes += len(headers[-1]) + len(bodies[-1])
            if buffered_bytes >= BATCH_BYTES or count == len(batch):
                output = batch.slice(count - len(bodies), len(bodies))
                output = output.append_column("header", pa.array(headers, pa.binary()))
                yield output.append_column("body", pa.array(bodies, pa.binary()))
                headers, bodies, buffered_bytes = [], [], 0


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Atomically write each row's ``content`` to its ``path`` and yield the paths."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
            file_system, path = fs_cache.locate(uri)
            parent_dir = posixpath.dirname(path)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path, compression=None) as file:
                file.write(content.as_buffer())
            file_system.move(temp_path, path)
        yield batch.select(["path"])


def _read_lines_in_range(file: io.BufferedReader, start: int, end: int) -> bytes:
    if start > file.tell():
        file.seek(start - 1)
        file.readline()
    lines = file.read(max(end - file.tell(), 0))
    return lines + file.readline() if lines and not lines.endswith(b"\n") else lines
