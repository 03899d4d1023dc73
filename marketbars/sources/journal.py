"""A table's commit log: one small, immutable JSON file per load, versioned from 0.

Finding the latest entry, or that of a named load, takes a few lookups and no directory listing.
"""

import json
import re
import uuid
from functools import lru_cache, partial

from pyspark.sql import SparkSession

from marketbars.sources import folders


def validate_load_name(load: str) -> str:
    """Return the load name, or raise ValueError if it is not safe to use in a filename."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load):
        raise ValueError(
            f"a load's name has only letters, digits, '_' and '-', got {load!r}"
        )
    return load


class Journal:
    """An append-only commit log. Each entry is a dictionary with a ``name``, which may be None."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known_length = 0
        self._read_entry = lru_cache(1024)(partial(folders.read_text, spark))

    def __len__(self) -> int:
        length, step = self._known_length, 1
        while step:
            if folders.exists(self.spark, self._entry_path(length + step - 1)):
                length, step = length + step, step * 2
            else:
                step //= 2
        self._known_length = length
        return length

    def entry(self, version: int) -> dict:
        """Return the entry for the given version."""
        return json.loads(self._read_entry(self._entry_path(version)))

    def find(self, name: str) -> int | None:
        """Return the version of the entry with this name, or None if it does not exist."""
        path = self._name_path(name)
        hint = (
            folders.read_text(self.spark, path)
            if folders.exists(self.spark, path)
            else ""
        )
        # The version hint is written first, so a writer may have crashed before adding its entry.
        if hint and int(hint) < len(self) and self.entry(int(hint))["name"] == name:
            return int(hint)
        return None

    def add(self, version: int, entry: dict) -> None:
        """Atomically write the next entry."""
        if entry["name"]:
            folders.write_text(self.spark, self._name_path(entry["name"]), str(version))
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        folders.write_text(self.spark, temp_path, json.dumps(entry))
        folders.rename(self.spark, temp_path, self._entry_path(version))

    def _entry_path(self, version: int) -> str:
        return f"{self.folder}/_{version:010}.json"

    def _name_path(self, name: str) -> str:
        return f"{self.folder}/_name-{validate_load_name(name)}"
