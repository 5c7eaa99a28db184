"""Shared corpus helpers for text cleanup, row keys, holdout splits and materialization."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.session import setting
from yardbook.sources.scratch import IterationCheckpointer

FOLDS = 5

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null ``text`` with the empty string and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text``.

    The key distinguishes documents with null or duplicate ids. Duplicate rows share a key.
    """
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_rows(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` appears in the ``row`` column of ``excluded``."""
    join_key = unique_column_name(documents, "row")
    return documents.join(
        excluded.select(F.col("row").alias(join_key)),
        row_key() == F.col(join_key),
        "anti",
    )


def held_out(key: Column | str = "doc_id") -> Column:
    """Flag keys in the holdout set excluded from training: one fifth of all keys, plus nulls."""
    return F.coalesce(F.crc32(as_column(key).cast("string")) % FOLDS == 0, F.lit(True))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the values of ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def materialize(
    df: DataFrame, replacing: IterationCheckpointer | None = None
) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files and return a scan of the result.

    If ``replacing`` is given, that checkpointer's previous checkpoint is also deleted.
    """
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return (replacing or IterationCheckpointer(df.sparkSession)).save(df)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
