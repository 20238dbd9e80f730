"""Notes held in a catalog table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}$")


def checked_table_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def read_table_notes(spark: SparkSession, table: str, id_col: str = "row_id",
                     type_col: str = "doc_type", text_col: str = "text") -> DataFrame:
    """``doc_id, doc_type, text`` of the rows with non-null text, through SQL.

    The filter is part of the query, so it reaches the table scan and rows
    with null text are never read into the job.
    """
    for c in (id_col, type_col, text_col):
        checked_table_name(c)
    return spark.sql(
        f"SELECT CAST({id_col} AS BIGINT) AS doc_id, CAST({type_col} AS INT) AS doc_type, "
        f"CAST({text_col} AS STRING) AS text FROM {checked_table_name(table)} "
        f"WHERE {text_col} IS NOT NULL")
