from notespark.operators.section_dictionary import (load_section_dictionary,
                                                    section_dictionary_rejects)
from notespark.operators.sections import segment_sections
from notespark.plans.tables import NoteTables

from .conftest import rows_of

DICT = [(1, 1, "history"), (2, 1, "medications"), (3, 1, "plan"), (4, 2, "history"), (5, 2, "résumé")]


def sections_of(spark, cases, big=10**6):
    d = spark.createDataFrame(DICT, "section_id int, doc_type int, heading string")
    notes = spark.createDataFrame(cases, "doc_id bigint, doc_type int, text string")
    out = {}
    for r in segment_sections(notes, load_section_dictionary(d), big).orderBy("doc_id", "seq").collect():
        out.setdefault(r.doc_id, []).append((r.section_id, r.span_begin, r.span_end, r.span_text))
    return out


CASES = [
    (1, 1, "Intro\nHistory: cough\nPlan:\nrest"),
    (2, 2, "Intro\nHistory: cough\nPlan:\nrest"),
    (3, 3, "Intro\nHistory: cough\nPlan:\nrest"),
    (4, 1, "No history: none"),
    (5, 2, "😀\r\n RÉSUMÉ\r\nok"),
    (6, 1, "Plan: a\nPlan: b"),
    (7, 1, ""),
    (8, None, None),
    (9, None, "History: x"),
]
EXPECTED = {
    1: [(None, 0, 6), (1, 6, 21), (3, 21, 31)],
    2: [(None, 0, 6), (4, 6, 31)],
    3: [(None, 0, 31)],
    4: [(None, 0, 16)],
    5: [(None, 0, 3), (5, 3, 14)],
    6: [(3, 0, 8), (3, 8, 15)],
    9: [(None, 0, 10)],
}


def test_hand_written_cases(spark):
    got = sections_of(spark, CASES)
    assert {k: [x[:3] for x in v] for k, v in got.items()} == EXPECTED
    texts = dict((c[0], c[2]) for c in CASES)
    for doc_id, secs in got.items():
        assert "".join(s[3] for s in secs) == texts[doc_id]


def test_large_dictionary_path_agrees(spark):
    assert sections_of(spark, CASES, big=0) == sections_of(spark, CASES)


def test_dictionary_validation(spark):
    # Made-up dictionary rows covering every reject reason.
    rows = [(1, 1, " History "), (1, 1, "history"), (2, 1, None), (None, 1, "x"), (3, 1, "  \t"),
            (4, 1, "a:b"), (5, 1, "Wet\nRead"), (6, 2, "plan"), (7, 2, "PLAN"), (8, 2, "exam")]
    refs = spark.createDataFrame(rows, "section_id int, doc_type int, heading string")
    usable = sorted(tuple(r) for r in load_section_dictionary(refs).collect())
    assert usable == [(1, 1, "history"), (8, 2, "exam")]
    reasons = sorted(((r.section_id, r.reason) for r in section_dictionary_rejects(refs).collect()),
                     key=lambda x: (x[0] is None, x[0] or 0))
    assert reasons == [(2, "null_field"), (3, "empty_heading"), (4, "bad_character"), (5, "bad_character"),
                       (6, "conflicting_id"), (7, "conflicting_id"), (None, "null_field")]


def test_both_ways_to_look_headings_up_give_the_same_sections(spark, odd_dir):
    tables = NoteTables(spark, odd_dir)
    ways = [rows_of(segment_sections(tables.notes(), tables.dictionary(), most)) for most in (0, 2_000)]
    assert ways[0] == ways[1] and ways[0]
