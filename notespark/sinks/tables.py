"""Catalog tables for results that others look up by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from notespark.sources.catalog import checked_table_name


def quarantine(rows: DataFrame, table: str, folder: str) -> DataFrame:
    """Write rejected rows to the table ``table`` and return them as read from there.

    ``folder`` is a new folder for this run's rows.  An earlier table of that name
    then shows the new rows; its files stay."""
    rows.write.parquet(folder)
    return show_folder(rows.sparkSession, table, folder)


def replace_tables(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace the content of several tables as a whole: {name: rows} -> {name: table}.

    All rows are written to new folders under ``folder`` before the first table changes, so a
    failed run leaves every table as it was, and readers never see part of a result.
    The files of earlier runs stay."""
    run = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    for table, rows in frames.items():
        rows.write.parquet(f"{run}/{checked_table_name(table)}")
    return {table: show_folder(rows.sparkSession, table, f"{run}/{table}") for table, rows in frames.items()}


def show_folder(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Make the table ``table`` show the Parquet files of ``folder``; it is created where it is missing."""
    table = checked_table_name(table)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet")
    return spark.table(table)


def name_results(spark: SparkSession, table: str, folder: str, columns: list[str]) -> None:
    """Make the result rows of a growing folder readable by name; later runs are included.

    The folder holds parquet rows of several kinds, of which ``result`` rows count."""
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {checked_table_name(table)} AS SELECT {listed} FROM parquet.`{folder}` "
              "WHERE kind = 'result'")
