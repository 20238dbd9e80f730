"""Keeping delivered tables right when the section dictionary or a patient's consent changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.operators.section_dictionary import load_section_dictionary, section_dictionary_rejects
from notespark.operators.sections import segment_sections
from notespark.plans.incremental import SECTION_COLUMNS
from notespark.session import stored
from notespark.sinks.tables import replace_tables
from notespark.sources.csv import read_csv_strings
from notespark.sources.notes import distinct_notes


def read_section_refs(spark: SparkSession, path: str) -> DataFrame:
    """A section dictionary from a CSV file with a header; an unreadable number is null, so its row is rejected later."""
    rows = read_csv_strings(spark, path)
    named = {c.lower(): F.col(f"`{c}`") for c in rows.columns}
    return rows.select(named["section_id"].try_cast("int").alias("section_id"), named["doc_type"].try_cast("int").alias("doc_type"),
                       named["heading"].alias("heading"))


def dictionary_update_job(spark: SparkSession, note_events: DataFrame, dictionary_path: str, table: str,
                          dictionary_table: str, rejects_table: str, data_folder: str) -> DataFrame:
    """Bring the sections in ``table`` up to date with a new dictionary file and return the table.

    ``table`` holds the sections of ``note_events`` with a ``revision``; ``dictionary_table`` holds
    the usable headings that they were cut with.  Only notes of types whose headings changed are
    cut again.  Notes whose sections then differ get all rows replaced, under the next revision;
    all other rows stay.  Unusable rows of the file go to ``rejects_table`` with their reasons.

    A run that stops early leaves the old tables or can be repeated; one with the same
    dictionary changes nothing."""
    refs = read_section_refs(spark, dictionary_path)
    rejects, usable, known = section_dictionary_rejects(refs), stored(load_section_dictionary(refs)), spark.table(dictionary_table)
    types = stored(usable.exceptAll(known).union(known.exceptAll(usable)).select("doc_type").distinct())
    if types.isEmpty():
        replace_tables({rejects_table: rejects}, data_folder)
        return spark.table(table)
    now = spark.table(table)
    notes = distinct_notes(note_events.join(types, "doc_type", "left_semi"))
    fresh = stored(segment_sections(notes, usable))
    # A row that stands on one side only marks its note.
    old = now.join(notes.select("doc_id"), "doc_id", "left_semi")
    sides = old.select(*SECTION_COLUMNS, F.lit(-1).alias("side")).union(fresh.select(*SECTION_COLUMNS, F.lit(1)))
    differing = stored(sides.groupBy(*SECTION_COLUMNS).agg(F.sum("side").alias("side")).where("side != 0").select("doc_id").distinct())
    revision = (now.agg(F.max("revision")).first()[0] or 0) + 1
    changed = fresh.join(differing, "doc_id", "left_semi").withColumn("revision", F.lit(revision))
    rows = now.join(differing, "doc_id", "left_anti").unionByName(changed)
    return replace_tables({table: rows, dictionary_table: usable, rejects_table: rejects}, data_folder)[table]


def without_withdrawn(rows: DataFrame, withdrawals: str) -> DataFrame:
    """``rows`` (with subject_id) of patients who are not in the table ``withdrawals``, for use before every load."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(withdrawals):
        return rows
    return rows.join(spark.table(withdrawals).select("subject_id").distinct(), "subject_id", "left_anti").select(*rows.columns)


def patient_withdrawal_job(spark: SparkSession, withdrawn: DataFrame, notes: str, derived: dict[str, str],
                           withdrawals: str, data_folder: str) -> DataFrame:
    """Delete the notes of ``withdrawn`` patients (subject_id) from all tables and return what was removed.

    ``notes`` is the note table (row_id, subject_id); ``derived`` maps each table made from it to its
    column of note ids.  The report, ``subject_id, table_name, n_removed``, is the table
    ``withdrawals``: later loads leave its patients out with ``without_withdrawn``.

    The report is written before any row goes and the note table, which tells whose notes
    are whose, is replaced last.  So a stopped run can be started again, and a second run
    changes neither tables nor report.  The files of earlier versions stay in their folders:
    delete them where the law asks for it."""
    patients = stored(withdrawn.where("subject_id is not null").select("subject_id").distinct())
    owned = stored(spark.table(notes).join(patients, "subject_id", "left_semi").select("subject_id", F.col("row_id").alias("note")).distinct())
    tables = {**derived, notes: "row_id"}
    removed = None
    for table, key in tables.items():
        found = spark.table(table).select(F.col(key).alias("note")).join(owned, "note")
        some = found.groupBy("subject_id").agg(F.count("*").alias("n_removed")).withColumn("table_name", F.lit(table))
        removed = some if removed is None else removed.unionByName(some)
    report = patients.select("subject_id", F.explode(F.array(*map(F.lit, tables))).alias("table_name")).join(
        removed, ["subject_id", "table_name"], "left").select("subject_id", "table_name", F.coalesce("n_removed", F.lit(0)).alias("n_removed"))
    if spark.catalog.tableExists(withdrawals):
        before = spark.table(withdrawals)
        report = before.unionByName(report.join(before, ["subject_id", "table_name"], "left_anti"))
    out = replace_tables({withdrawals: report}, data_folder)[withdrawals]
    if not owned.isEmpty():
        replace_tables({table: spark.table(table).join(owned, F.col(key) == F.col("note"), "left_anti") for table, key in tables.items()}, data_folder)
    return out
