"""Lightweight file system metadata operations for HDFS, object store and local paths."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Matches glob metacharacters. Valid as both a Python and a Java regex.
_GLOB_CHARACTERS = r"[*?\[\]{}\\]"


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def join(base: str, *names: str) -> str:
    """Append ``names`` to a path or URI."""
    return "/".join([str(base).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, as it appears in Spark's file listings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so tasks use the same file system as Spark.

    Only Hadoop understands mount tables, so the URI points to the underlying storage.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, to_absolute_path(spark, path))
    missing_segments: list[str] = []
    while not (hadoop_path.isRoot() or file_system.exists(hadoop_path)):
        missing_segments.insert(0, hadoop_path.getName())
        hadoop_path = hadoop_path.getParent()
    return quote(
        join(file_system.resolvePath(hadoop_path).toString(), *missing_segments),
        safe="/:@",
    )


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI, for use inside tasks."""
    uri = quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
    return pyarrow.fs.FileSystem.from_uri(uri)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """Yield the non-hidden names in ``folder`` that match a glob, or nothing if it is missing.

    Each name costs a JVM call, so consume only what is needed from a folder of data files.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.isDirectory(hadoop_path):
        glob_filter = _java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
        names = (
            status.getPath().getName()
            for status in file_system.listStatus(hadoop_path, glob_filter)
        )
        yield from (name for name in names if not name.startswith((".", "_")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(_GLOB_CHARACTERS, r"\\\g<0>", str(path))


def is_glob(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has glob metacharacters and does not exist as a literal path."""
    return escape_glob(path) != str(path) and not exists(spark, path)


def _glob_statuses(spark: SparkSession, folder: str, pattern: str):
    file_system, glob_path = resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    return file_system.globStatus(glob_path) or []


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob of one or more levels, relative to ``folder``."""
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in _glob_statuses(spark, folder, pattern)
    )
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths :func:`glob` would return, without fetching them from the JVM."""
    return len(_glob_statuses(spark, folder, pattern))


def first_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the full path of the first glob match under ``folder``, or ``None``."""
    return next(
        (
            status.getPath().toString()
            for status in _glob_statuses(spark, folder, pattern)
        ),
        None,
    )


def _string_encoder(spark: SparkSession):
    return _java_class(spark, "org.apache.spark.sql.Encoders").STRING()


def list_data_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the ``uri`` of each file Spark would read under ``folders``, including zero-byte files.

    The URIs are passed from Spark's file listing to the tasks without leaving the JVM.
    """
    patterns = [
        folder if is_glob(spark, folder) else escape_glob(folder) for folder in folders
    ]
    input_files = spark.read.format("binaryFile").load(patterns)._jdf.inputFiles()
    uri_seq = _java_class(spark, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        input_files
    )
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, _string_encoder(spark)).toDF(),
        spark,
    )
    num_partitions = max(
        1, min(len(input_files), spark.sparkContext.defaultParallelism)
    )
    return uris_df.toDF("uri").repartition(num_partitions)


def load_listed_files(reader: DataFrameReader, listing: DataFrame) -> DataFrame:
    """Load the paths in the ``file`` column with ``reader``, keeping the path list in the JVM."""
    spark = listing.sparkSession
    patterns = listing.select(F.regexp_replace("file", _GLOB_CHARACTERS, r"\\$0"))
    paths = getattr(patterns._jdf, "as")(_string_encoder(spark)).collect()
    return DataFrame(reader._jreader.load(paths), spark)


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename the file ``source`` to ``target``, overwriting any existing file."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    # Bypass mount tables and checksum files, since both add extra steps to a rename.
    folder = file_system.resolvePath(target_path.getParent()).toString()
    source_path = file_system.resolvePath(source_path)
    file_system, target_path = resolve_hadoop_path(
        spark, join(folder, target_path.getName())
    )
    checksum_fs_class = _java_class(spark, "org.apache.hadoop.fs.ChecksumFileSystem")
    if checksum_fs_class._java_lang_class.isInstance(file_system):
        file_system = file_system.getRawFileSystem()
    try:
        if file_system.rename(source_path, target_path):
            return
    except Py4JJavaError:
        if not file_system.exists(target_path):
            raise
    _rename_with_overwrite(spark, file_system, source_path, target_path)


def _rename_with_overwrite(
    spark: SparkSession, file_system, source_path, target_path
) -> None:
    """Rename with ``OVERWRITE``, which HDFS and object stores require if the target exists."""
    rename_enum = _java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_class = _java_class(spark, "org.apache.hadoop.fs.FileContext")
    context = context_class.getFileContext(file_system.getUri(), file_system.getConf())
    context.rename(source_path, target_path, options)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an optionally compressed UTF-8 file, without its line ending."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = _java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(file_system.getConf()).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = _java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        return _java_class(spark, "java.io.BufferedReader")(reader).readLine() or ""
    finally:
        stream.close()
