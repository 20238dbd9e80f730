"""Each query against DuckDB SQL that states its result, on two table folders."""
import pytest

from notespark.operators import deid, dictionary_spans, phi_terms, regex_spans
from notespark.operators import section_dictionary, sections, sentences, tokens
from notespark.plans import queries as q
from notespark.plans import reports, reviews

from .conftest import duck_for, duck_rows, rows_of

CASES = [
    (q.load_section_dictionary, section_dictionary.USABLE_HEADINGS_SQL),
    (q.section_dictionary_rejects, section_dictionary.DICTIONARY_REJECTS_SQL),
    (q.segment_sections, sections.SECTIONS_SQL),
    (q.segment_sentences, sentences.SENTENCES_SQL),
    (q.tokenize_notes, tokens.TOKENS_SQL),
    (q.load_phi_terms, phi_terms.USABLE_TERMS_SQL),
    (q.term_rejects, phi_terms.TERM_REJECTS_SQL),
    (q.term_label_conflicts, phi_terms.TERM_LABEL_CONFLICTS_SQL),
    (q.annotate_regex, regex_spans.REGEX_SPANS_SQL),
    (q.annotate_dictionary, dictionary_spans.DICTIONARY_SPANS_SQL),
    (q.merge_phi_spans, deid.MERGED_GROUPS_SQL),
    (q.deidentify_notes, deid.DEIDENTIFIED_NOTES_SQL),
    (q.copied_forward_sentences, reviews.COPIED_SENTENCES_SQL),
    (q.unlisted_name_candidates, reviews.UNLISTED_NAMES_SQL),
] + [(getattr(q, name), sql) for name, sql in reports.REPORT_SQL.items()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    assert rows_of(query(spark, folder)) == duck_rows(duck_for(folder), sql)
