import re
from datetime import date, datetime, timedelta

from notespark.operators.deid import deidentify, phi_groups
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.section_dictionary import load_section_dictionary
from notespark.plans import reviews
from notespark.plans.research import shift_note_dates
from notespark.plans.reviews import copied_forward_sentences, unlisted_name_candidates

# All notes, names and numbers here are made up for the test.
ROWS = [(1, 1, "Intro 1234\nPlan: Labs: Ada Roe\nMeds:\nAda 1234", 5, "a"), (2, 1, "Plan: 1234 Ada Port", 5, "b"),
        (3, 2, "Plan: Ada", 6, "a"), (4, 1, None, 6, "a"), (5, 1, "", 6, "a")]
TERMS = [("Ada", "NAME", "people"), ("Ada Roe", "NAME", "people"), ("Roe", "NAME", "people"), ("Port", "PLACE", "places"),
         ("Roe Meds", "PLACE", "places")]


def tables(spark):
    return (spark.createDataFrame(ROWS, "doc_id long, doc_type int, text string, subject_id long, category string"),
            load_section_dictionary(spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string")),
            spark.createDataFrame([(1, "ID", "[0-9]{4}")], "rule_id int, label string, pattern string"),
            spark.createDataFrame(TERMS, "term string, label string, list_name string"))


def test_density_counts_groups_where_they_begin(spark):
    notes, dictionary, rules, terms = tables(spark)
    rows = reviews.section_phi_density(notes, dictionary, phi_groups(notes, rules, load_phi_terms(terms))).collect()
    got = {(r.section_id, r.category): (r.n_groups, r.n_chars) for r in rows}
    # "Roe\nMeds" is a listed place, so it and "Ada Roe" are one group.
    assert got == {(None, "a"): (2, 20), (7, "a"): (3, 34), (7, "b"): (3, 19)}
    assert all(r.groups_per_1000_chars == 1000 * r.n_groups / r.n_chars for r in rows)


def test_unknown_headings_inside_sections(spark):
    notes, dictionary, _, _ = tables(spark)
    rows = reviews.sentence_heading_drift(notes, dictionary).collect()
    assert [(r.doc_id, r.section_id, r.span_text) for r in rows] == [(1, 7, "Meds:")]


def test_a_new_list_gains_and_loses_groups(spark):
    notes, _, rules, terms = tables(spark)
    rows = {(r.doc_id, r.change, r.label, r.span_text)
            for r in reviews.term_list_impact(notes, rules, terms, "places").collect()}
    assert rows == {(1, "lost", "NAME", "Ada Roe"), (1, "gained", "NAME", "Ada Roe\nMeds"), (2, "gained", "PLACE", "Port")}


def test_pseudonyms_are_stable_within_a_patient_only(spark):
    notes, _, rules, terms = tables(spark)
    groups = phi_groups(notes, rules, load_phi_terms(terms))
    texts = {r.doc_id: r.text for r in reviews.pseudonymize_notes(notes, groups, "k").collect()}
    plain = {r.doc_id: r.text for r in deidentify(notes, rules, load_phi_terms(terms)).collect()}
    strip = lambda t: t and re.sub(r"\[([A-Z]+)_[A-Za-z0-9]{1,12}\]", r"[\1]", t)
    assert {i: strip(t) for i, t in texts.items()} == plain
    codes = {i: dict(re.findall(r"\[([A-Z]+)_(\w+)\]", t or "")) for i, t in texts.items()}
    assert codes[1]["ID"] == codes[2]["ID"] and codes[1]["NAME"] == codes[2]["NAME"] != codes[3]["NAME"]
    other = {r.doc_id: r.text for r in reviews.pseudonymize_notes(notes, groups, "other").collect()}
    assert other[1] != texts[1] and other[4] is None and other[5] == ""


def test_copied_sentences_name_their_first_note(spark):
    day = lambda d, h=None: (date(2020, 1, d), None if h is None else datetime(2020, 1, d, h))
    rows = [(5, 1, *day(2, 3), "Old. New one."), (9, 1, *day(1), "Old. Old. same\n"), (7, 1, *day(2), "New one. Old."),
            (1, 2, *day(1), "Old."), (2, 2, *day(1), "old."), (3, 2, *day(1), None), (4, 1, *day(1, 1), "same")]
    notes = spark.createDataFrame([(i, 1, text, s, d, t) for i, s, d, t, text in rows],
                                  "doc_id bigint, doc_type int, text string, subject_id bigint, chart_date date, chart_time timestamp")
    found = {(r.doc_id, r.seq): (r.span_text, r.source_doc_id) for r in copied_forward_sentences(notes).collect()}
    assert found == {(9, 0): ("Old.", None), (9, 1): ("Old.", None), (9, 2): ("same", None), (4, 0): ("same", 9),
                     (7, 0): ("New one.", None), (7, 1): ("Old.", 9), (5, 0): ("Old.", 9), (5, 1): ("New one.", 7),
                     (1, 0): ("Old.", None), (2, 0): ("old.", None)}


def test_capitalised_words_that_are_never_small_are_candidates(spark):
    texts = ["Ana Moor met Brem. Brem left", "the Moor, Brem; Fever", "fever Élan Xi77", None, "Ana Brem 5a"]  # made-up people
    notes = spark.createDataFrame([(i, 1, text, i // 2) for i, text in enumerate(texts)], "doc_id bigint, doc_type int, text string, subject_id bigint")
    groups = spark.createDataFrame([(0, 0, 3, "NAME"), (1, 4, 8, "NAME"), (2, 13, 14, "ID"), (4, 0, 3, "NAME")],
                                   "doc_id bigint, span_begin int, span_end int, label string")
    found = {r.word: tuple(r)[1:] for r in unlisted_name_candidates(notes, groups).collect()}
    assert found == {"moor": (1, 1, 1, 1), "brem": (4, 3, 2, 2), "élan": (1, 1, 1, 0)}


def test_dates_move_and_other_identifiers_are_masked(spark):
    text = "2020-02-29, 01.03.2020; 3/01/2020 and 30.02.2020, 1899-12-31, 5551234 2020-03-01"
    spans = [("2020-02-29", "DATE"), ("01.03.2020", "DATE"), ("3/01/2020", "DATE"), ("30.02.2020", "DATE"), ("1899-12-31", "DATE"), ("5551234", "PHONE")]
    notes = spark.createDataFrame([(1, text, 3), (2, None, 3), (3, "", 4), (4, "2020-02-29", 3)], "doc_id bigint, text string, subject_id bigint")
    groups = spark.createDataFrame([(1, label, text.index(t), text.index(t) + len(t), t) for t, label in spans] + [(4, "DATE", 0, 10, "2020-02-29")],
                                   "doc_id bigint, label string, span_begin int, span_end int, span_text string")
    rows = {r.doc_id: r for r in shift_note_dates(notes, groups, "made-up key").collect()}
    first = date.fromisoformat(rows[4].text)
    next_day = first + timedelta(days=1)
    assert first != date(2020, 2, 29)
    assert rows[1].text == (f"{first}, {next_day:%d.%m.%Y}; {next_day.month}/{next_day.day}/{next_day.year} and [DATE], [DATE], [PHONE] 2020-03-01")
    assert (rows[1].n_shifted, rows[1].n_redactions) == (3, 3)
    assert [tuple(rows[i])[1:] for i in (2, 3)] == [(None, 0, 0), ("", 0, 0)]
