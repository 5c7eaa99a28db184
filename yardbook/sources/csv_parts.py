"""Write CSV part files with a size limit in bytes.

Multiline CSV files are not splittable, so each is read by a single task, and Spark can only limit
file size by record count. Here each task keeps a running total of its record sizes and rolls over
to a new subfolder at each multiple of the limit. The part files are then moved into one folder.
Excluding the header and one record, no file exceeds the limit, however skewed the record sizes
are. The rows are computed once, with no shuffle or sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.jvm import JavaCallBuilder
from yardbook.functions.names import quoted
from yardbook.session import allow_unsorted_writes, map_concurrently
from yardbook.sources import files
from yardbook.sources.csv_format import csv_reader, csv_writer
from yardbook.sources.scratch import create_scratch_folder
from yardbook.sources.tables import read_table

MAX_PART_BYTES = 512 << 20

# Maximum serialized size in bytes per fixed-width type. Unlisted types are no wider than a decimal.
_MAX_TYPE_WIDTHS = {
    "boolean": 5,
    "int": 11,
    "bigint": 20,
    "double": 25,
    "date": 14,
    "timestamp": 30,
}
_DECIMAL_WIDTH = 45


def _estimate_record_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's CSV size in bytes, without serializing it."""
    dtypes = dict(df.dtypes)
    varlen_columns = [
        name for name, dtype in dtypes.items() if dtype.startswith(("string", "binary"))
    ]
    fixed_bytes = sum(
        _MAX_TYPE_WIDTHS.get(dtypes[name], _DECIMAL_WIDTH) + 1
        for name in dtypes.keys() - varlen_columns
    )

    def build_size_expr(name: str) -> str:
        # Quotes are doubled, and binary values are hex-encoded.
        expansion = (
            3
            if dtypes[name] == "binary"
            else f"""if(contains({quoted(name)}, '"'), 2, 1)"""
        )
        return f"coalesce(bigint(octet_length({quoted(name)})) * {expansion}, 0)"

    return F.expr(
        " + ".join(
            [
                str(fixed_bytes + 3 * len(varlen_columns)),
                *map(build_size_expr, varlen_columns),
            ]
        )
    )


def _move_parts(
    spark: SparkSession, subfolder: str, part_index: str, target_folder: str
) -> None:
    """Move part files from this write's temporary subfolder to the target, then delete it."""
    file_system, source_path = files.resolve_hadoop_path(spark, subfolder)
    _, target_path = files.resolve_hadoop_path(spark, target_folder)

    def move_part(name: str) -> None:
        destination = target_path.suffix("/" + name.replace("-", f"-{part_index}-", 1))
        if not file_system.rename(source_path.suffix(f"/{name}"), destination):
            raise OSError(f"could not move {name} from {subfolder} to {target_folder}")

    map_concurrently(spark, move_part, files.list_names(spark, subfolder))
    file_system.delete(source_path, True)


def write_csv(df: DataFrame, path: str, max_part_bytes: int = MAX_PART_BYTES) -> None:
    """Write ``df`` as part files in the new folder ``path``. Empty input produces no part files."""
    spark = df.sparkSession
    part_column = f"part_{uuid.uuid4().hex}"
    byte_offset = JavaCallBuilder(spark).total_before(_estimate_record_bytes(df))
    indexed_df = df.withColumn(part_column, F.floor(byte_offset / max_part_bytes))
    allow_unsorted_writes(spark)
    csv_writer(indexed_df).partitionBy(part_column).save(str(path))
    for subfolder in files.glob(spark, path, f"{part_column}=*"):
        _move_parts(
            spark, files.join(path, subfolder), subfolder.partition("=")[2], path
        )


def replace_csv_folders(
    df: DataFrame,
    root: str,
    partition_columns: Sequence[str],
    index_column: str,
    num_partitions: int,
    max_part_bytes: int = MAX_PART_BYTES,
) -> None:
    """Overwrite the partitions under ``root`` that have rows in ``df``.

    ``partition_columns`` must be string columns. ``index_column`` gives each output partition a
    unique index below ``num_partitions``. None of these columns is written to the CSV files.
    """
    spark = df.sparkSession
    write_tag = f".{uuid.uuid4().hex}."
    record_bytes = _estimate_record_bytes(df.drop(*partition_columns, index_column))
    byte_offset = JavaCallBuilder(spark).total_before(
        record_bytes, F.col(index_column), num_partitions
    )
    # Write each task's first part directly to its partition, so Spark overwrites that partition.
    suffix = F.when(
        F.col(index_column) > 0, F.concat(F.lit(write_tag), index_column)
    ).otherwise("")
    routed_df = (
        df.withColumn(index_column, F.floor(byte_offset / max_part_bytes))
        .withColumn(partition_columns[-1], F.concat(partition_columns[-1], suffix))
        .drop(index_column)
    )
    writer = (
        csv_writer(routed_df)
        .partitionBy(*partition_columns)
        .option("partitionOverwriteMode", "dynamic")
    )
    allow_unsorted_writes(spark)
    writer.save(root, mode="overwrite")
    for subfolder in files.glob(
        spark, root, "*/" * (len(partition_columns) - 1) + f"*{write_tag}*"
    ):
        target_folder, _, part_index = subfolder.partition(write_tag)
        _move_parts(
            spark,
            files.join(root, subfolder),
            part_index,
            files.join(root, target_folder),
        )


def query_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the tracking feed through CSV, including NaN, infinities and decimals."""
    tracking_df = read_table(spark, data_dir, "tracking_stats")
    path = files.join(create_scratch_folder(spark, "csv"), "tracking_stats")
    write_csv(tracking_df, path)
    return csv_reader(spark, tracking_df.schema).load(path)
