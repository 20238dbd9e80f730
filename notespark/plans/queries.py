"""Queries over a folder of note-export tables.

Each function takes a session and the folder holding the parquet tables
(``note_events``, ``note_lines``, ``section_refs``, ``phi_patterns``,
``phi_terms``) and returns a lazy DataFrame; nothing runs until the
caller acts on it.
"""

from __future__ import annotations

import secrets as _secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.operators import deid as _deid
from notespark.operators import dictionary_spans as _dict
from notespark.operators import phi_rules as _rules
from notespark.operators import phi_terms as _terms
from notespark.operators import regex_spans as _regex
from notespark.operators import section_dictionary as _secdict
from notespark.operators import sections as _sections
from notespark.operators import sentences as _sentences
from notespark.operators import tokens as _tokens
from notespark.operators.merge import merge_phi_spans as _merge
from notespark.plans import annotations as _ann
from notespark.plans import reports as _rep
from notespark.plans import reviews as _reviews
from notespark.plans.patients import linked_patient_groups as _linked
from notespark.plans.research import shift_note_dates as _shift
from notespark.plans.tables import NoteTables

# Section ids pulled out by ``extract_section_text`` unless told otherwise:
# discharge diagnosis, findings, plan of care and course notes.
DEFAULT_EXTRACT_SECTIONS = (9, 15, 22, 26)


def _t(spark: SparkSession, folder: str) -> NoteTables:
    return NoteTables(spark, folder)


# Side tables -------------------------------------------------------------

def load_section_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).dictionary()


def section_dictionary_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _secdict.section_dictionary_rejects(_t(spark, folder).section_refs())


def load_phi_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).rules()


def phi_rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _rules.phi_rule_rejects(_t(spark, folder).phi_patterns())


def load_phi_terms(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).terms()


def term_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _terms.term_rejects(_t(spark, folder).phi_terms())


def term_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return _terms.term_label_conflicts(_t(spark, folder).phi_terms())


# Annotations ---------------------------------------------------------------

def segment_sections(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _sections.segment_sections(t.notes(), t.dictionary())


def segment_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return _sentences.segment_sentences(_t(spark, folder).notes())


def tokenize_notes(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens.tokenize_notes(_t(spark, folder).notes())


def annotate_regex(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _regex.annotate_regex(t.notes(), t.rules())


def annotate_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _dict.annotate_dictionary(t.notes(), t.terms())


def merge_phi_spans(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _merge(_deid.detect_phi(t.notes(), t.rules(), t.terms()))


def deidentify_notes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _deid.deidentify(t.notes(), t.rules(), t.terms())


def deidentify_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Mask every dictation line; a line's key is its (file, line number)."""
    t = _t(spark, folder)
    lines = t.note_lines().select(F.struct("file_name", "line_no").alias("doc_id"),
                                  F.lit(None).cast("int").alias("doc_type"),
                                  F.col("line").alias("text"))
    masked = _deid.deidentify(lines, t.rules(), t.terms())
    return masked.select(F.col("doc_id.file_name").alias("file_name"),
                         F.col("doc_id.line_no").alias("line_no"), "text", "n_redactions")


def annotation_layers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _ann.annotation_layers(t.notes(), t.dictionary(), t.rules(), t.terms())


def sections_with_sentences(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _ann.sections_with_sentences(t.notes(), t.dictionary())


def redacted_sections(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _ann.redacted_sections(t.notes(), t.dictionary(), t.rules(), t.terms())


def redacted_sentences(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _ann.redacted_sentences(t.notes(), t.rules(), t.terms())


def residual_phi_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _ann.residual_phi(t.notes(), t.rules(), t.terms())


def extract_section_text(spark: SparkSession, folder: str,
                         section_ids=DEFAULT_EXTRACT_SECTIONS) -> DataFrame:
    t = _t(spark, folder)
    return _ann.extract_section_text(t.notes(), t.dictionary(), section_ids)


def sentences_with_phi(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _ann.sentences_with_phi(t.notes(), t.rules(), t.terms())


# Reports -------------------------------------------------------------------

def note_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _rep.note_length_profile(_t(spark, folder).note_events())


def note_arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _rep.note_arrival_delay_profile(_t(spark, folder).note_events())


def notes_without_sections(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.notes_without_sections(t.notes("category"), t.dictionary())


def sentence_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _rep.sentence_length_stats(_t(spark, folder).notes())


def phi_counts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    notes = t.notes("category")
    return _rep.phi_counts_by_category(notes, _deid.phi_groups(notes, t.rules(), t.terms()))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.rule_hit_counts(t.notes(), t.rules())


def term_match_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.term_match_frequency(t.notes(), t.terms())


def candidate_headings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.candidate_headings(t.notes(), t.dictionary())


def subject_annotation_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.subject_annotation_summary(t.notes("subject_id", "chart_date"), t.dictionary(),
                                           t.rules(), t.terms())


def redaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.redaction_summary(t.notes("category"), t.rules(), t.terms())


def phi_by_section(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    notes = t.notes()
    return _rep.phi_by_section(notes, t.dictionary(), _deid.phi_groups(notes, t.rules(), t.terms()))


def section_coverage_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.section_coverage_by_category(t.notes("category"), t.dictionary())


def phi_values_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    notes = t.notes("subject_id")
    return _rep.phi_values_by_subject(notes, _deid.phi_groups(notes, t.rules(), t.terms()))


def distinct_phi_values(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    notes = t.notes()
    return _rep.distinct_phi_values(_deid.phi_groups(notes, t.rules(), t.terms()))


def approx_section_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.approx_section_length_quantiles(t.notes(), t.dictionary())


def dedupe_note_events(spark: SparkSession, folder: str) -> DataFrame:
    return _rep.dedupe_note_events(_t(spark, folder).note_events())


def validate_note_events(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _rep.validate_note_events(t.note_events(), t.dictionary())


# Note preparation ----------------------------------------------------------

def project_notes_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row bound by column name as ``doc_id, doc_type, text``."""
    from notespark.sources.notes import project_by_name
    return project_by_name(_t(spark, folder).note_events(), "row_id", "text", "doc_type")


def notes_as_type_one(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row with its document type set to 1, for sources without a type."""
    from notespark.sources.notes import default_doc_type, project_by_name
    return default_doc_type(project_by_name(_t(spark, folder).note_events(), "row_id", "text"))


def notes_with_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose text is not null (empty text kept); the filter reaches the scan."""
    from notespark.sources.notes import filter_text_not_null, project_by_name
    return filter_text_not_null(project_by_name(_t(spark, folder).note_events(), "row_id", "text", "doc_type"))


def spread_notes(spark: SparkSession, folder: str, n_tasks: int = 16) -> DataFrame:
    """Export rows spread over ``n_tasks`` tasks by note id before annotation."""
    from notespark.sources.notes import project_by_name, repartition_notes
    return repartition_notes(project_by_name(_t(spark, folder).note_events(), "row_id", "text", "doc_type"),
                             n_tasks)


def counted_notes(spark: SparkSession, folder: str) -> DataFrame:
    """``n_records``: the export rows that one pass over the notes has processed."""
    from notespark.sources.notes import count_processed, project_by_name
    counted, seen = count_processed(project_by_name(_t(spark, folder).note_events(), "row_id", "text", "doc_type"))
    counted.write.format("noop").mode("overwrite").save()
    return spark.range(1).select(F.lit(int(seen.get["n_records"])).cast("long").alias("n_records"))


# Reviews -------------------------------------------------------------------

def section_phi_density(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    notes = t.notes("category")
    return _reviews.section_phi_density(notes, t.dictionary(), _deid.phi_groups(notes, t.rules(), t.terms()))


def sentence_heading_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _reviews.sentence_heading_drift(t.notes(), t.dictionary())


def term_list_impact(spark: SparkSession, folder: str, list_name: str = "places") -> DataFrame:
    t = _t(spark, folder)
    return _reviews.term_list_impact(t.notes(), t.rules(), t.phi_terms(), list_name)


def pseudonymize_notes(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """``key`` keeps codes equal from run to run; without one, each run makes its own."""
    t = _t(spark, folder)
    notes = t.notes("subject_id")
    return _reviews.pseudonymize_notes(notes, _deid.phi_groups(notes, t.rules(), t.terms()), key or _secrets.token_hex(32))


def linked_patient_groups(spark: SparkSession, folder: str, labels=("MRN", "ID")) -> DataFrame:
    """Patients whose notes share a record or insurance number."""
    t = _t(spark, folder)
    return _linked(t.notes("subject_id"), t.rules(), list(labels))


def copied_forward_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return _reviews.copied_forward_sentences(_t(spark, folder).notes("subject_id", "chart_date", "chart_time"))


def unlisted_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    notes = t.notes("subject_id")
    return _reviews.unlisted_name_candidates(notes, _deid.phi_groups(notes, t.rules(), t.terms()))


def shift_note_dates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """``key`` keeps the shifts equal from run to run; without one, each run makes its own."""
    t = _t(spark, folder)
    notes = t.notes("subject_id")
    return _shift(notes, _deid.phi_groups(notes, t.rules(), t.terms()), key or _secrets.token_hex(32))
