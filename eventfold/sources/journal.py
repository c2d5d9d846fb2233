"""Persist job state between steps as small, numbered JSON files."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from eventfold.sources.files import Storage


class Journal:
    """A log of immutable entries, each written atomically and in ascending order."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._storage = Storage(spark, path)
        self._known: dict[int, Any] = {}

    def path_of(self, number: int) -> str:
        return f"{self._path}/{number}.json"

    def numbers(self) -> list[int]:
        file_names = self._storage.names(self._path)
        numbers = sorted(
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )
        cache = self._known
        self._known = {number: cache[number] for number in numbers if number in cache}
        return numbers

    def newest(self, below: int | None = None) -> int | None:
        return max(
            (number for number in self.numbers() if below is None or number < below),
            default=None,
        )

    def has_reached(self, number: int) -> bool:
        """Return whether entry `number` or a later one has been written."""
        return any(entry_number >= number for entry_number in self.numbers())

    def read(self, number: int | None) -> Any:
        """Read and cache an entry. Return None if `number` is None."""
        if number is None:
            return None
        cache = self._known
        if number not in cache:
            cache[number] = json.loads(self._storage.read_text(self.path_of(number)))
        return cache[number]

    def write(self, number: int, entry: Any) -> None:
        self._storage.write_text(
            self._storage.claim(self.path_of(number)), json.dumps(entry)
        )

    def trim(self, keep: int = 2) -> None:
        """Delete entries written by this process, retaining the journal's latest `keep` entries."""
        for number in self.numbers()[:-keep]:
            self._storage.remove_own(self.path_of(number))
