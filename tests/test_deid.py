from notespark.operators.deid import deidentify, phi_groups
from notespark.operators.phi_rules import load_phi_rules, phi_rule_rejects
from notespark.operators.phi_terms import load_phi_terms, term_label_conflicts, term_rejects
from notespark.operators.regex_spans import annotate_regex

# Made-up rules, terms and identifiers for the tests.
RULES = [(1, "email", r"[\p{L}0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
         (2, "PHONE", r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}"),
         (3, "IP", r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"),
         (4, "ID", "[0-9]{16}"),
         (5, "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
         (6, "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
         (7, "AGE", "[0-9]*"),
         (8, "ZIP", None),
         (9, "BAD", "[0-9"),
         (9, "BAD", "[0-9")]
TERMS = [("ada roe", "NAME", "full"), ("Roe", "NAME", "last"), ("Port  Alder", "PLACE", "places"),
         ("alder", "name ", "last"), (None, "NAME", "last"), ("  ", "NAME", "last"), ("Zed", None, "first")]
LINE = "Seen by Dr. Ada Roe (ada.roe@example.org) in Port Alder on 2021-03-04."


def side(spark):
    rules = spark.createDataFrame(RULES, "rule_id int, label string, pattern string")
    terms = spark.createDataFrame(TERMS, "term string, label string, list_name string")
    return rules, terms


def test_rule_validation(spark):
    rules, _ = side(spark)
    usable = sorted(tuple(r) for r in load_phi_rules(rules).collect())
    assert [u[:2] for u in usable] == [(1, "EMAIL"), (2, "PHONE"), (3, "IP"), (4, "ID"), (5, "DATE")]
    rejects = sorted((r.rule_id, r.reason) for r in phi_rule_rejects(rules).collect())
    assert rejects == [(7, "matches_empty"), (8, "null_pattern"), (9, "invalid_pattern"), (9, "invalid_pattern")]


def test_term_normalisation(spark):
    _, terms = side(spark)
    usable = sorted(tuple(r) for r in load_phi_terms(terms).collect())
    assert usable == [("ada roe", "NAME", 2), ("alder", "NAME", 1), ("port alder", "PLACE", 2), ("roe", "NAME", 1)]
    assert sorted(r.reason for r in term_rejects(terms).collect()) == ["no_token", "no_token", "null_label"]
    assert term_label_conflicts(terms).count() == 0


def test_masking_nested_and_overlapping(spark):
    rules, terms = side(spark)
    notes = spark.createDataFrame([(1, 1, LINE), (2, 1, None), (3, 1, ""), (4, 1, "nothing here"),
                                   (5, 1, "ADA\nROE and 😀 roe")], "doc_id bigint, doc_type int, text string")
    out = {r.doc_id: (r.text, r.n_redactions)
           for r in deidentify(notes, load_phi_rules(rules), load_phi_terms(terms)).collect()}
    assert out[1] == ("Seen by Dr. [NAME] ([EMAIL]) in [PLACE] on [DATE].", 4)
    assert out[2] == (None, 0)
    assert out[3] == ("", 0)
    assert out[4] == ("nothing here", 0)
    assert out[5] == ("[NAME] and 😀 [NAME]", 2)


def test_groups_cover_spans(spark):
    rules, terms = side(spark)
    notes = spark.createDataFrame([(1, 1, LINE)], "doc_id bigint, doc_type int, text string")
    groups = [(g.seq, g.label, g.span_begin, g.span_end, g.span_text, g.n_spans)
              for g in phi_groups(notes, load_phi_rules(rules), load_phi_terms(terms)).orderBy("seq").collect()]
    assert groups == [(0, "NAME", 12, 19, "Ada Roe", 2), (1, "EMAIL", 21, 40, "ada.roe@example.org", 3),
                      (2, "PLACE", 45, 55, "Port Alder", 2), (3, "DATE", 59, 69, "2021-03-04", 1)]


def test_group_across_sentences_marks_both(spark):
    from notespark.plans.annotations import sections_with_sentences, sentences_with_phi
    from notespark.operators.section_dictionary import load_section_dictionary
    rules, terms = side(spark)
    # A made-up note whose name runs across a line break, so one group touches two sentences.
    notes = spark.createDataFrame([(1, 1, "Plan: call Ada\nRoe today. Fine.\nHistory: none")],
                                  "doc_id bigint, doc_type int, text string")
    rows = sorted((r.seq, r.span_text, tuple(r.labels), r.n_groups)
                  for r in sentences_with_phi(notes, load_phi_rules(rules), load_phi_terms(terms)).collect())
    assert rows == [(0, "Plan: call Ada", ("NAME",), 1), (1, "Roe today.", ("NAME",), 1)]
    d = spark.createDataFrame([(3, 1, "plan"), (1, 1, "history")], "section_id int, doc_type int, heading string")
    placed = sorted((r.sentence_seq, r.section_seq, r.section_id)
                    for r in sections_with_sentences(notes, load_section_dictionary(d)).collect())
    assert placed == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 1, 1)]


def test_empty_matches_are_no_spans_and_move_no_label(spark):
    # Invented text; the look-ahead and the word edge match without taking a character.
    notes = spark.createDataFrame([(1, 1, "Ada 12 met Ada 34")], "doc_id bigint, doc_type int, text string")
    rules = spark.createDataFrame([(1, "X", "(?=Ada)"), (2, "D", "[0-9]+"), (3, "Y", r"\b|met")],
                                  "rule_id int, label string, pattern string")
    spans = {(r.label, r.span_begin, r.span_end) for r in annotate_regex(notes, rules).collect()}
    assert {s for s in spans if s[0] != "Y"} == {("D", 4, 6), ("D", 15, 17)}
    assert all(e > b for _, b, e in spans)
    no_terms = load_phi_terms(spark.createDataFrame([], "term string, label string, list_name string"))
    assert deidentify(notes, rules.where("rule_id < 3"), no_terms).first().text == "Ada [D] met Ada [D]"


def test_a_note_with_very_many_matches_is_masked_in_order(spark):
    text = "".join(f"w{i % 7} " for i in range(6000))
    notes = spark.createDataFrame([(1, 1, text)], "doc_id bigint, doc_type int, text string")
    rules = spark.createDataFrame([(1, "D", "[0-9]")], "rule_id int, label string, pattern string")
    no_terms = load_phi_terms(spark.createDataFrame([], "term string, label string, list_name string"))
    row = deidentify(notes, rules, no_terms).first()
    assert (row.text, row.n_redactions) == ("w[D] " * 6000, 6000)
