"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yardbook.sources import files
from yardbook.sources.tables import STRICT_READ_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_root = tempfile.mkdtemp(prefix="yardbook-")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, temp_root)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_root)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder under ``spark.checkpoint.dir``.

    Only that folder is deleted when the application exits.
    """
    folder = files.join(_shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


class IterationCheckpointer:
    """Checkpoints an iterative computation, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._newest: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write a checkpoint and read it back, invalidating the previously returned DataFrame."""
        folder = create_scratch_folder(self._spark, "step")
        rows.write.parquet(folder, mode="append")
        self.discard()
        self._newest = folder
        return (
            self._spark.read.schema(rows.schema)
            .options(**STRICT_READ_OPTIONS)
            .parquet(folder)
        )

    def discard(self) -> None:
        """Delete the latest checkpoint written by :meth:`save`."""
        if self._newest:
            file_system, checkpoint_path = files.resolve_hadoop_path(
                self._spark, self._newest
            )
            file_system.cancelDeleteOnExit(checkpoint_path)
            file_system.delete(checkpoint_path, True)
            self._newest = None


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame that reads it.

    This truncates lineage like ``checkpoint()``, but also provides column pruning and accurate
    size statistics, so downstream joins are not planned from compounded estimates.
    """
    return IterationCheckpointer(rows.sparkSession).save(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running jobs do not leak files."""
    checkpointer = IterationCheckpointer(rows.sparkSession)
    try:
        yield checkpointer.save(rows)
    finally:
        checkpointer.discard()
