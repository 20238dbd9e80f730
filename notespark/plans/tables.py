"""Access to a folder of note-export tables, with the usual derivations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from notespark.operators.phi_rules import load_phi_rules
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.section_dictionary import load_section_dictionary
from notespark.sources import tables as t
from notespark.sources.notes import distinct_notes


@dataclass
class NoteTables:
    """Tables of one note export, read from ``folder`` as parquet."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return t.read_table(self.spark, self.folder, name)

    def note_events(self) -> DataFrame:
        return self.read(t.NOTE_EVENTS)

    def note_lines(self) -> DataFrame:
        return self.read(t.NOTE_LINES)

    def section_refs(self) -> DataFrame:
        return self.read(t.SECTION_REFS)

    def phi_patterns(self) -> DataFrame:
        return self.read(t.PHI_PATTERNS)

    def phi_terms(self) -> DataFrame:
        return self.read(t.PHI_TERMS)

    def notes(self, *extra: str) -> DataFrame:
        """Distinct notes ``doc_id, doc_type, text`` plus ``extra`` export columns."""
        return distinct_notes(self.note_events(), *extra)

    def dictionary(self) -> DataFrame:
        return load_section_dictionary(self.section_refs())

    def rules(self) -> DataFrame:
        return load_phi_rules(self.phi_patterns())

    def terms(self) -> DataFrame:
        return load_phi_terms(self.phi_terms())
