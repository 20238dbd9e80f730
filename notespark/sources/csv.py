"""Gzipped (or plain) CSV note exports with a header and multi-line fields.

The reader never infers types (inference is an extra pass over the whole
input): every field is read as a string, columns are bound by their
header name whatever its case, and values are cast explicitly.  An
unquoted empty field is null and a quoted empty field ("") is the empty
string; the reader's null marker is set to a value no text can equal so
the two stay apart.  Gzip is decompressed by the file source; a gzipped
file is read by one task, so notes are spread with ``repartition_notes``
before annotation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker that makes only unquoted empty fields read as null.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Fractions of a second may be missing in an export.
READ_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Column types of a note export; names are matched case-insensitively.
NOTE_EXPORT_TYPES = {
    "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint", "chart_date": "date",
    "chart_time": "timestamp", "store_time": "timestamp", "category": "string",
    "description": "string", "cgid": "bigint", "is_error": "int", "doc_type": "int",
    "text": "string",
}


def read_csv_strings(spark: SparkSession, path: str, header: bool = True,
                     schema: str | None = None) -> DataFrame:
    """All fields as strings, with quoted multi-line values intact."""
    reader = spark.read.option("multiLine", True).option("quote", '"').option("escape", '"') \
        .option("nullValue", NULL_MARKER).option("header", header).option("lineSep", "\n") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("inferSchema", False).option("mode", "FAILFAST")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def typed(c: Column, type_name: str) -> Column:
    if type_name == "date":
        return F.to_date(c, DATE_FORMAT)
    if type_name == "timestamp":
        return F.to_timestamp(c, READ_TIMESTAMP_FORMAT)
    return c.cast(type_name)


def bind_by_name(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Select ``types``' columns by header name, case-insensitively, and cast them."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in types if n not in by_lower]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return df.select(*[typed(F.col(f"`{by_lower[n]}`"), t).alias(n) for n, t in types.items()])


def read_csv_notes(spark: SparkSession, path: str,
                   types: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV note export into typed rows, column names in lower case."""
    return bind_by_name(read_csv_strings(spark, path), types or NOTE_EXPORT_TYPES)
