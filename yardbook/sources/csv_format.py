"""The CSV dialect used by all exports, chosen so that values round-trip unchanged.

Nulls are written as an unquoted ``NA``, quotes are doubled, whitespace is preserved and timestamps
keep microsecond precision. The only lossy case is the string ``NA``, which reads back as null.
"""

from __future__ import annotations

import csv

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from yardbook.sources import files
from yardbook.sources.tables import STRICT_READ_OPTIONS

MISSING = "NA"

_DIALECT = {
    "header": True,
    "nullValue": MISSING,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # The default, NUL, would drop NUL characters from strings
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Writer only: without an explicit format, the reader uses its much faster ISO 8601 parser.
_WRITER_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# With column pruning, a record truncated after the selected columns would go undetected.
_READER_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
    **STRICT_READ_OPTIONS,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` in the export dialect, with a header and no index column."""
    return df.write.format("csv").options(**_DIALECT, **_WRITER_OPTIONS)


def csv_record(*values: Column | str) -> Column:
    """Serialize ``values`` as one record in the export dialect, without a line terminator."""
    options = {key: str(value) for key, value in (_DIALECT | _WRITER_OPTIONS).items()}
    return F.to_csv(F.struct(*values), options)


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return an export dialect reader that fails on a header mismatch or a malformed record."""
    return (
        spark.read.format("csv").schema(schema).options(**_DIALECT, **_READER_OPTIONS)
    )


def infer_header_schema(
    spark: SparkSession, path: str, known_schema: StructType
) -> StructType | None:
    """Build a schema from a CSV header, using types from ``known_schema`` or defaulting to string.

    For a folder, only one file is sampled; :func:`csv_reader` validates the others against the
    schema on read. Returns None if the folder has no CSV files.
    """
    if files.is_folder(spark, path):
        path = files.first_match(spark, path, "[^._]*.csv*")
        if path is None:
            return None
    (header,) = csv.reader([files.read_first_line(spark, path).removeprefix("\ufeff")])
    dtypes = {field.name: field.dataType for field in known_schema}
    return StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
