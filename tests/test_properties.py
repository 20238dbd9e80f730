"""Properties over generated texts: tiling, substrings, disjointness, masking."""
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from notespark.operators.deid import deidentify, phi_groups
from notespark.operators.phi_rules import load_phi_rules
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.section_dictionary import load_section_dictionary
from notespark.operators.sections import segment_sections
from notespark.operators.sentences import segment_sentences
from notespark.operators.tokens import tokenize_notes

ALPHABET = st.sampled_from(list("ab .!?:\n\r\t-é😀1") + ["Plan:", "HISTORY", "ada roe", "2021-03-04", "x@y.org"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=6)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, texts):
    return spark.createDataFrame([(i, 1 + i % 2, t) for i, t in enumerate(texts)],
                                 "doc_id bigint, doc_type int, text string")


@SETTINGS
@given(TEXTS)
def test_sections_tile_and_sentences_are_disjoint(spark, texts):
    d = spark.createDataFrame([(1, 1, "plan"), (2, 2, "history")], "section_id int, doc_type int, heading string")
    notes = frame(spark, texts)
    secs = {}
    for r in segment_sections(notes, load_section_dictionary(d)).orderBy("doc_id", "seq").collect():
        assert texts[r.doc_id][r.span_begin:r.span_end] == r.span_text
        secs.setdefault(r.doc_id, []).append(r.span_text)
    for i, t in enumerate(texts):
        assert "".join(secs.get(i, [])) == t
    last = {}
    for r in segment_sentences(notes).orderBy("doc_id", "seq").collect():
        assert texts[r.doc_id][r.span_begin:r.span_end] == r.span_text
        assert "\n" not in r.span_text and r.span_text == r.span_text.strip(" \t\r\n") and r.span_text
        assert r.span_begin >= last.get(r.doc_id, 0)
        last[r.doc_id] = r.span_end
    for r in tokenize_notes(notes).collect():
        assert texts[r.doc_id][r.span_begin:r.span_end] == r.token


@SETTINGS
@given(TEXTS)
def test_masking_keeps_other_text(spark, texts):
    rules = load_phi_rules(spark.createDataFrame(
        [(1, "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"), (2, "EMAIL", "[a-z]+@[a-z]+\\.[a-z]{2,}")],
        "rule_id int, label string, pattern string"))
    terms = load_phi_terms(spark.createDataFrame([("ada roe", "NAME", "l"), ("roe", "NAME", "l")],
                                                 "term string, label string, list_name string"))
    notes = frame(spark, texts)
    groups = {}
    for g in phi_groups(notes, rules, terms).collect():
        groups.setdefault(g.doc_id, []).append((g.span_begin, g.span_end, g.label))
    for r in deidentify(notes, rules, terms).collect():
        t, out = texts[r.doc_id], []
        pos = 0
        for b, e, label in sorted(groups.get(r.doc_id, [])):
            assert b >= pos
            out.append(t[pos:b] + f"[{label}]")
            pos = e
        assert r.text == "".join(out) + t[pos:]


def test_results_do_not_depend_on_partitioning(spark):
    texts = ["Plan: a.\nHISTORY b! c", "ada roe 2021-03-04", "", "x\n\nPlan:\n y. z"] * 5
    d = spark.createDataFrame([(1, 1, "plan"), (2, 2, "history")], "section_id int, doc_type int, heading string")
    one = frame(spark, texts).coalesce(1)
    many = frame(spark, texts).repartition(7)
    for op in (lambda n: segment_sections(n, load_section_dictionary(d)), segment_sentences, tokenize_notes):
        assert sorted(map(tuple, op(one).collect())) == sorted(map(tuple, op(many).collect()))
