"""Parquet tables of a note export, read by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NOTE_EVENTS = "note_events"
NOTE_LINES = "note_lines"
SECTION_REFS = "section_refs"
PHI_PATTERNS = "phi_patterns"
PHI_TERMS = "phi_terms"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
