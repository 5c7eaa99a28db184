"""Partitioned Parquet tables with atomic commits for merges and streaming writes.

An in-place overwrite deletes a partition before its replacement exists, so an interruption could
lose the only copy. Instead, each change is a regular partitioned write to a new folder, followed
by a small commit file that lists the current folders of every partition::

    <table>/data/version=<id>/season=2024/part-*.parquet
    <table>/commits/0000000007.json

Interrupted writes are therefore never visible, and unaffected partitions are never rewritten.
Each commit also records the loads applied so far, which makes replays idempotent.
Concurrent writers are not supported.

A process deletes the folders it wrote a few commits after they are superseded, which keeps
storage bounded for long-running streams.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardbook.functions.names import quoted
from yardbook.operators.joins import filter_to_batch_keys
from yardbook.session import allow_unsorted_writes
from yardbook.sources import files
from yardbook.sources.frames import create_local_dataframe
from yardbook.sources.journal import Journal
from yardbook.sources.tables import STRICT_READ_OPTIONS

# Appends are compacted once a partition has this many folders of the same generation.
FOLDERS_PER_GENERATION = 16

# Superseded data is retained for this many commits so that in-flight scans can finish.
RETAINED_COMMITS = 3

# Segments written by this process, per table, mapped to the last commit that referenced them.
_written_here: dict[str, dict[_Segment, int]] = {}


class LoadBatch(NamedTuple):
    """Identifies a load: a named file drop, or batch ``number`` of a named feed."""

    name: str
    number: int = 0


class _Segment(NamedTuple):
    """The output of one write to one partition. Compaction produces a next-generation segment."""

    partition: int
    version: str
    generation: int


@dataclass
class _Commit:
    number: int = 0
    schema: dict | None = None
    pieces: list[_Segment] = field(default_factory=list)
    loads: dict[str, dict] = field(default_factory=dict)

    def __post_init__(self):
        self.pieces = [_Segment(*segment) for segment in self.pieces]

    def has(self, load: LoadBatch | None) -> bool:
        applied = self.loads.get(load.name) if load else None
        return applied is not None and applied["number"] >= load.number

    def pieces_in(self, partitions: Iterable[int]) -> list[_Segment]:
        selected = set(partitions)
        return [segment for segment in self.pieces if segment.partition in selected]

    def pieces_of(self, load: LoadBatch) -> list[_Segment]:
        return [_Segment(*segment) for segment in self.loads[load.name]["pieces"]]


def _distinct_new_rows(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    if known is None:
        return rows.distinct()
    return rows.distinct().join(known, known.columns, "left_anti").select(*rows.columns)


@dataclass(frozen=True)
class StoredTable:
    """A partitioned Parquet table at ``path``, backed by a commit log.

    Attributes:
        partition_by: Non-null integer partition column. Updates replace whole partitions.
        rebalance: Whether to rebalance before writing to avoid small files. Disabled for
            play-level tables, where files are already large and the shuffle is expensive.
        subfolders: Sub-partition columns that readers can use for partition pruning.
    """

    spark: SparkSession
    path: str
    partition_by: str = "season"
    rebalance: bool = True
    subfolders: tuple[str, ...] = ()

    def exists(self) -> bool:
        return self._commits.count() > 0

    def has_load(self, load: LoadBatch) -> bool:
        return self._head().has(load)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        head = self._head()
        return self._scan(
            head, head.pieces if partitions is None else head.pieces_in(partitions)
        )

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values in ``rows``."""
        return sorted(
            row[0] for row in rows.select(self.partition_by).distinct().collect()
        )

    def partitions_written_by(self, load: LoadBatch) -> list[int]:
        """Return the partitions written by the last applied load named ``load.name``."""
        return [segment.partition for segment in self._head().pieces_of(load)]

    def overwrite(self, rows: DataFrame) -> None:
        head = self._head()
        self._commit(head, rows, dropping=head.pieces)

    def replace(self, rows: DataFrame, partitions: Iterable[int]) -> None:
        """Drop ``partitions`` and add ``rows`` in a single commit."""
        head = self._head()
        self._commit(head, rows, dropping=head.pieces_in(partitions))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: LoadBatch | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows + changes)``.

        This is a no-op if ``load`` was already applied. ``changes`` must be deterministic, since
        it is evaluated twice: once for its partition values and once for the write.
        """
        head = self._head()
        if head.has(load):
            return
        affected_segments = (
            head.pieces_in(self.partitions_of(changes)) if head.pieces else []
        )
        rows = (
            self._scan(head, affected_segments).unionByName(changes)
            if head.schema
            else changes
        )
        self._commit(head, merge_fn(rows), dropping=affected_segments, load=load)

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        load: LoadBatch,
        deduplicate_fn: Callable[
            [DataFrame, DataFrame | None], DataFrame
        ] = _distinct_new_rows,
    ) -> DataFrame:
        """Append deduplicated rows whose ``keys`` are new, and return the rows added by ``load``.

        Rows with equal keys must be identical. ``deduplicate_fn`` receives the incoming rows and
        their keys already in the table (``None`` if it is empty), and returns the rows to append.
        Pass a custom function for wide rows. Replaying a feed's last load returns the same rows
        as before, so downstream steps can be replayed too.
        """
        head = self._head()
        if not head.has(load):
            head, existing_keys = self._compact(head), None
            if head.pieces:
                existing_keys = filter_to_batch_keys(
                    self._scan_near(head, rows, keys[0]), rows, keys
                ).select(*keys)
            head = self._commit(head, deduplicate_fn(rows, existing_keys), load=load)
        return self._scan(head, head.pieces_of(load))

    def folders(self, partition: int) -> list[str]:
        """Return the folders that currently make up a partition."""
        return [
            self._folder(segment) for segment in self._head().pieces_in([partition])
        ]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders. The owner must clean up those from past runs."""
        active_folders = set(map(self._folder, self._head().pieces))
        all_folders = (
            files.join(self._data, version, partition)
            for version in files.list_names(self.spark, self._data)
            for partition in files.list_names(
                self.spark, files.join(self._data, version)
            )
        )
        return [folder for folder in all_folders if folder not in active_folders]

    @property
    def _data(self) -> str:
        return files.join(self.path, "data")

    @property
    def _commits(self) -> Journal:
        return Journal(self.spark, files.join(self.path, "commits"))

    def _head(self) -> _Commit:
        return _Commit(**(self._commits.latest() or {}))

    def _folder(self, segment: _Segment) -> str:
        partition = f"{self.partition_by}={segment.partition}"
        return files.join(self._data, f"version={segment.version}", partition)

    def _scan(self, head: _Commit, segments: Sequence[_Segment]) -> DataFrame:
        if head.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(head.schema)
        if not segments:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(
            **STRICT_READ_OPTIONS, basePath=self._data
        )
        return reader.parquet(*map(self._folder, segments)).selectExpr(
            *map(quoted, schema.names)
        )

    def _scan_near(self, head: _Commit, rows: DataFrame, key: str) -> DataFrame:
        """Scan only the partitions and ``key`` range covered by ``rows``, skipping other files."""
        stats_df = rows.agg(F.collect_set(self.partition_by), F.min(key), F.max(key))
        partitions, min_key, max_key = stats_df.first()
        existing_df = self._scan(head, head.pieces_in(partitions))
        return existing_df.filter(F.col(key).between(min_key, max_key))

    def _commit(
        self,
        head: _Commit,
        rows: DataFrame,
        dropping: Sequence[_Segment] = (),
        load: LoadBatch | None = None,
        generation: int = 0,
    ) -> _Commit:
        version = f"v{uuid.uuid4().hex}"
        folder = files.join(self._data, f"version={version}")
        output_df = (
            rows.hint("rebalance", self.partition_by) if self.rebalance else rows
        )
        if not self.rebalance:
            allow_unsorted_writes(rows.sparkSession)
        output_df.write.partitionBy(self.partition_by, *self.subfolders).parquet(folder)

        names = files.list_names(self.spark, folder)
        new_segments = [
            _Segment(int(name.partition("=")[2]), version, generation) for name in names
        ]
        applied = (
            {load.name: {"number": load.number, "pieces": new_segments}} if load else {}
        )
        commit = _Commit(
            head.number + 1,
            rows.schema.toNullable().jsonValue(),
            [segment for segment in head.pieces if segment not in dropping]
            + new_segments,
            head.loads | applied,
        )
        self._commits.add(asdict(commit), commit.number)
        self._retire(commit, new_segments)
        return commit

    def _retire(self, head: _Commit, new_segments: Sequence[_Segment]) -> None:
        """Delete segments written by this process that no recent commit or replay needs."""
        tracked = _written_here.setdefault(self._data, {})
        replayable = (
            segment
            for name in head.loads
            for segment in head.pieces_of(LoadBatch(name))
        )
        referenced = tracked.keys() & {*head.pieces, *replayable}
        tracked.update(dict.fromkeys([*new_segments, *referenced], head.number))
        for segment in [
            segment
            for segment, last_used in tracked.items()
            if head.number - last_used > RETAINED_COMMITS
        ]:
            del tracked[segment]
            file_system, folder = files.resolve_hadoop_path(
                self.spark, self._folder(segment)
            )
            is_last_in_version = all(
                other.version != segment.version for other in tracked
            )
            file_system.delete(
                folder.getParent() if is_last_in_version else folder, True
            )

    def _compact(self, head: _Commit) -> _Commit:
        """Compact segments to keep folders per partition logarithmic in the number of appends."""
        groups: dict[tuple[int, int], list[_Segment]] = {}
        for segment in head.pieces:
            groups.setdefault((segment.partition, segment.generation), []).append(
                segment
            )
        for (_, generation), segments in groups.items():
            if len(segments) >= FOLDERS_PER_GENERATION:
                head = self._commit(
                    head, self._scan(head, segments), segments, None, generation + 1
                )
        return head
