"""Term matching: chains of words, long terms, nested and repeated matches.  All names are made up."""
import re

import pytest

from notespark.operators import dictionary_spans
from notespark.operators.dictionary_spans import annotate_dictionary
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.tokens import listed_token_rows, token_rows

LONG = " ".join(f"w{i % 7}" for i in range(30))


def matches(texts, terms):
    """Every run of words compared with every term."""
    found = set()
    for doc, text in texts:
        words = list(re.finditer(r"[^\W_]+", text or ""))
        for term, label in terms:
            own = [w.lower() for w in re.findall(r"[^\W_]+", term)]
            for i in range(len(words) - len(own) + 1):
                if own and [w.group().lower() for w in words[i:i + len(own)]] == own:
                    b, e = words[i].start(), words[i + len(own) - 1].end()
                    found.add((doc, label, b, e, text[b:e]))
    return found


@pytest.mark.parametrize("terms", [
    [("Ana Moor", "NAME"), ("Moor", "NAME"), ("moor", "PLACE"), ("Moor Hill", "PLACE"), ("Hill", "HOSPITAL")],
    [("go go go", "NAME"), ("go", "PLACE")],
    [(LONG, "NAME"), ("w1 w2", "PLACE"), ("w2 w3 w4", "NAME")],
    [("Élan d'Or", "NAME"), ("or", "PLACE")],
    [],
])
def test_matches_equal_those_of_all_runs(spark, terms):
    texts = [(1, "Ana  Moor-Hill, moor hill; ANA\nMOOR"), (2, "go go go go, go"), (3, f"x {LONG} {LONG[:20]}"),
             (4, "élan D’OR 😀 Élan d'or"), (5, None), (6, ""), (7, "Ana"), (8, "Hill Ana")]
    notes = spark.createDataFrame([(i, 1, t) for i, t in texts], "doc_id bigint, doc_type int, text string")
    lists = spark.createDataFrame([(*t, "made up") for t in terms], "term string, label string, list_name string")
    rows = annotate_dictionary(notes, load_phi_terms(lists)).collect()
    found = [(r.doc_id, r.label, r.span_begin, r.span_end, r.span_text) for r in rows]
    assert len(found) == len(set(found))
    assert set(found) == matches(texts, terms)


def test_only_listed_tokens_become_rows(spark):
    texts = ["😀 Ana, " * 200 + "x Moor", "...", "none here", None, "", "b " * 64 + "ANA", "b " * 63 + "ana\n"]
    notes = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = listed_token_rows(notes, ["ana", "moor"]).collect()
    assert len(found) == 203
    assert sorted(found) == sorted(token_rows(notes).where("lower(token) in ('ana', 'moor')").collect())


def test_long_term_lists_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(dictionary_spans, "MAX_LISTED_WORDS", 0)
    test_matches_equal_those_of_all_runs(spark, [("Ana Moor", "NAME"), ("moor", "PLACE"), ("Hill", "HOSPITAL")])
