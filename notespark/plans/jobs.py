"""End-to-end batch jobs: read an export, annotate it, deliver the result.

Every job takes its inputs, staging folder and destination as explicit
paths or names, writes through Spark, and returns the delivered result
read back, so a caller can check what was written.  Staging folders are
made fresh under the given folder for each run and never reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.operators.deid import apply_groups, deidentify, detect_phi, phi_groups
from notespark.operators.phi_rules import load_phi_rules
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.section_dictionary import load_section_dictionary
from notespark.operators.sections import SECTION_SCHEMA, segment_sections
from notespark.operators.sentences import SENTENCE_SCHEMA, segment_sentences
from notespark.operators.merge import merge_phi_spans
from notespark.plans.annotations import assert_release_clean
from notespark.session import checkpoint_root
from notespark.sinks.csv import read_csv
from notespark.sinks.single_file import export_single_file
from notespark.sinks.tables import replace_tables
from notespark.sinks.text import write_text
from notespark.sources.avro import read_avro_notes
from notespark.sources.catalog import read_table_notes
from notespark.sources.csv import NOTE_EXPORT_TYPES, read_csv_notes
from notespark.sources.csv_file import read_csv_file
from notespark.sources.notes import (count_processed, default_doc_type, distinct_notes, one_per_key, project_by_name,
                                     spread_distinct)
from notespark.sources.text import read_text_lines

NLP_SCHEMA = ("doc_id BIGINT, layer STRING, seq INT, label STRING, span_begin INT, span_end INT, "
              "span_text STRING")
NOTE_EXPORT_SCHEMA = ", ".join(f"{n} {t.upper()}" for n, t in NOTE_EXPORT_TYPES.items())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def csv_sections_export_job(spark: SparkSession, csv_path: str, section_refs: DataFrame,
                            staging_folder: str, destination: str, n_tasks: int,
                            overwrite: bool = False) -> DataFrame:
    """Gzipped multi-line CSV notes -> sections (all as type 1) -> one CSV file."""
    if _exists(spark, destination) and not overwrite:
        raise FileExistsError(destination)
    raw = read_csv_notes(spark, csv_path, {"row_id": "bigint", "text": "string"})
    notes = spread_distinct(default_doc_type(project_by_name(raw, "row_id", "text")), n_tasks)
    sections = segment_sections(notes, load_section_dictionary(section_refs))
    export_single_file(sections, destination, staging_folder, ["doc_id", "seq"], overwrite)
    return read_csv_file(spark, destination, SECTION_SCHEMA)


def avro_sections_export_job(spark: SparkSession, avro_path: str, section_refs: DataFrame,
                             staging_folder: str, destination: str, n_tasks: int,
                             overwrite: bool = False) -> tuple[DataFrame, int]:
    """Avro notes bound by position -> sections by own type -> one CSV file.

    Also returns the number of Avro records read, counted while the
    export runs rather than in a separate pass.
    """
    if _exists(spark, destination) and not overwrite:
        raise FileExistsError(destination)
    counted, obs = count_processed(read_avro_notes(spark, avro_path))
    notes = spread_distinct(counted, n_tasks)
    sections = segment_sections(notes, load_section_dictionary(section_refs))
    export_single_file(sections, destination, staging_folder, ["doc_id", "seq"], overwrite)
    n_records = int(obs.get["n_records"])
    print(f"records read: {n_records}")
    return read_csv_file(spark, destination, SECTION_SCHEMA), n_records


def table_sentences_export_job(spark: SparkSession, table: str, staging_folder: str,
                               destination: str, n_tasks: int, overwrite: bool = False) -> DataFrame:
    """Non-null texts of a catalog table -> sentences with their note id -> one CSV file."""
    if _exists(spark, destination) and not overwrite:
        raise FileExistsError(destination)
    notes = spread_distinct(read_table_notes(spark, table), n_tasks)
    export_single_file(segment_sentences(notes), destination, staging_folder, ["doc_id", "seq"], overwrite)
    return read_csv_file(spark, destination, SENTENCE_SCHEMA)


def text_deidentify_job(spark: SparkSession, input_folder: str, output_folder: str,
                        phi_patterns: DataFrame, phi_terms: DataFrame) -> DataFrame:
    """Text files line by line -> masked lines -> text files in a new folder.

    Lines carry no key of their own, so each gets an id once and the
    numbered lines are checkpointed to the shared checkpoint folder; the
    masking join then sees the same ids however often tasks are retried.
    """
    if _exists(spark, output_folder):
        raise FileExistsError(output_folder)
    checkpoint_root(spark)
    lines = read_text_lines(spark, input_folder).select(
        F.monotonically_increasing_id().alias("doc_id"), F.lit(None).cast("int").alias("doc_type"),
        F.col("line").alias("text")).checkpoint(eager=True)
    rules, terms = load_phi_rules(phi_patterns), load_phi_terms(phi_terms)
    masked = apply_groups(lines, phi_groups(lines, rules, terms))
    write_text(masked.select("text"), output_folder)
    return spark.read.option("lineSep", "\n").text(output_folder).select(F.col("value").alias("text"))


def _deidentified_rows(rows: DataFrame, rules: DataFrame, terms: DataFrame,
                       n_tasks: int | None = None) -> DataFrame:
    """Every input row with its text masked; copies of a note masked alike."""
    notes = spread_distinct(rows.select(F.col("row_id").alias("doc_id"), "doc_type", "text"), n_tasks)
    groups = phi_groups(notes, rules, terms).withColumnRenamed("doc_id", "row_id")
    return apply_groups(rows, groups, key="row_id")


def csv_deidentified_export_job(spark: SparkSession, csv_path: str, phi_patterns: DataFrame,
                                phi_terms: DataFrame, staging_folder: str, destination: str,
                                overwrite: bool = False) -> DataFrame:
    """Gzipped CSV export -> the same records with masked text -> one CSV file with header."""
    if _exists(spark, destination) and not overwrite:
        raise FileExistsError(destination)
    rows = read_csv_notes(spark, csv_path)
    masked = _deidentified_rows(rows, load_phi_rules(phi_patterns), load_phi_terms(phi_terms))
    out = masked.select(*NOTE_EXPORT_TYPES.keys())
    export_single_file(out, destination, staging_folder, ["row_id"], overwrite, header=True)
    return read_csv_file(spark, destination, NOTE_EXPORT_SCHEMA, header=True)


def table_deidentify_job(spark: SparkSession, note_events: DataFrame, phi_patterns: DataFrame,
                         phi_terms: DataFrame, table: str, data_folder: str) -> DataFrame:
    """Write a de-identified copy of the notes, one row per note, as a catalog table.

    Each run writes a new folder under ``data_folder`` and then points the
    table at it in one catalog update, so readers see either the previous
    content or the new one.
    """
    notes = one_per_key(note_events, "row_id")
    masked = _deidentified_rows(notes, load_phi_rules(phi_patterns), load_phi_terms(phi_terms))
    return replace_tables({table: masked}, data_folder)[table]


def release_notes_job(spark: SparkSession, note_events: DataFrame, phi_patterns: DataFrame,
                      phi_terms: DataFrame, folder: str) -> DataFrame:
    """Write masked notes to a new folder and release them only if both detectors find nothing more.

    Raises ``ResidualIdentifiersFound`` otherwise; ``folder`` then has no ``released`` part."""
    rules, terms = load_phi_rules(phi_patterns), load_phi_terms(phi_terms)
    checked, released = f"{folder.rstrip('/')}/checked", f"{folder.rstrip('/')}/released"
    deidentify(distinct_notes(note_events), rules, terms).write.parquet(checked)
    masked = spark.read.parquet(checked)
    assert_release_clean(detect_phi(masked, rules, terms))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if not path(checked).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(path(checked), path(released)):
        raise RuntimeError(f"could not release {folder}")
    return spark.read.parquet(released)


def note_nlp_export_job(spark: SparkSession, note_events: DataFrame, section_refs: DataFrame,
                        phi_patterns: DataFrame, phi_terms: DataFrame, staging_folder: str,
                        destination: str, overwrite: bool = False) -> DataFrame:
    """Sections, sentences and identifier groups of all notes -> one ordered CSV file."""
    if _exists(spark, destination) and not overwrite:
        raise FileExistsError(destination)
    notes = spread_distinct(note_events.select(F.col("row_id").alias("doc_id"), "doc_type", "text"))
    dictionary = load_section_dictionary(section_refs)
    rules, terms = load_phi_rules(phi_patterns), load_phi_terms(phi_terms)
    sections = segment_sections(notes, dictionary).select(
        "doc_id", F.lit("section").alias("layer"), "seq", F.col("section_id").cast("string").alias("label"),
        "span_begin", "span_end", "span_text")
    sentences = segment_sentences(notes).select(
        "doc_id", F.lit("sentence").alias("layer"), "seq", F.lit(None).cast("string").alias("label"),
        "span_begin", "span_end", "span_text")
    groups = merge_phi_spans(detect_phi(notes, rules, terms)).select(
        "doc_id", F.lit("phi").alias("layer"), "seq", "label", "span_begin", "span_end", "span_text")
    rows = sections.unionByName(sentences).unionByName(groups)
    export_single_file(rows, destination, staging_folder, ["doc_id", "layer", "seq"], overwrite)
    return read_csv_file(spark, destination, NLP_SCHEMA)


def sections_delivery_job(spark: SparkSession, note_events: DataFrame, section_refs: DataFrame, staging_folder: str,
                          destination: str, parts_folder: str, n_parts: int, overwrite: bool = False) -> DataFrame:
    """Deliver all sections as one CSV file and as ``n_parts`` ordered part files, and return the parts' records.

    The parts hold whole notes, in order; one after the other they are the file.  Later steps
    read them in parallel, which one large file does not allow.  ``part_no`` counts from 0."""
    sections = segment_sections(distinct_notes(note_events), load_section_dictionary(section_refs))
    export_single_file(sections, destination, staging_folder, ["doc_id", "seq"], overwrite, parts_folder=parts_folder, n_parts=n_parts)
    number = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    return read_csv(spark, parts_folder, SECTION_SCHEMA).select(number.alias("part_no"), "*")
