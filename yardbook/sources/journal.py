"""A log of small, numbered JSON files for table commits, backfill progress and trained models."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from yardbook.sources import files


@dataclass(frozen=True)
class Journal:
    """An append-only log. Entries are numbered from 1 and written atomically."""

    spark: SparkSession
    path: str

    def count(self) -> int:
        """Count the entries using binary search, since a streaming job's journal can grow long."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._file(number))

        low, high = 0, 1
        while not is_missing(high):
            low, high = high, 2 * high
        return low + bisect_left(range(low + 1, high), True, key=is_missing)

    def entries(self) -> list[Any]:
        return [self._read(number) for number in range(1, self.count() + 1)]

    def latest(self) -> Any | None:
        number = self.count()
        return self._read(number) if number else None

    def add(self, entry: Any, number: int | None = None) -> int:
        """Append an entry and return its sequence number.

        Pass the expected ``number`` for optimistic concurrency control: ``FileExistsError`` is
        raised if another writer has already committed that entry.
        """
        number = number or self.count() + 1
        file_system, target_path = files.resolve_hadoop_path(
            self.spark, self._file(number)
        )
        _, temp_path = files.resolve_hadoop_path(
            self.spark, files.join(self.path, f".draft-{uuid.uuid4().hex}")
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self._file(number))
        return number

    def _file(self, number: int) -> str:
        return files.join(self.path, f"{number:010d}.json")

    def _read(self, number: int) -> Any:
        return json.loads(files.read_first_line(self.spark, self._file(number)))
