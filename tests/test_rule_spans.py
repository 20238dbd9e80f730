"""Pattern rules: texts that a match must hold.  All addresses and numbers are made up."""
import pytest

from notespark.operators.regex_spans import annotate_regex, demanded_text


@pytest.mark.parametrize("pattern, text", [
    (r"[\p{L}0-9._%+-]+@[a-z.-]+\.[a-z]{2,}", "@"), (r"MRN[ :#]*[0-9]{6,10}", "MRN"), (r"https?://x", "http"), (r"\+1 \([0-9]{3}\) 5", "+1 ("),
    ("ab?c*def{0}", "de"), (r"(?:ab|cd)e", ""), ("ab|c", ""), ("(?i)abc", ""), ("(?=ab)c", ""), (r"\Qa\Eb", ""), (r"(a)\1b", ""), ("(abc)?d", "d"),
    ("[a[b]]c", ""), ("[0-9]+", ""),
])
def test_demanded_text(pattern, text):
    assert demanded_text(pattern) == text


def test_notes_without_the_demanded_text_have_no_match(spark):
    notes = spark.createDataFrame([(1, "to a@b.org, c@d.org"), (2, "mrn 12 MRN 345"), (3, "none"), (4, None)], "doc_id bigint, text string")
    rules = spark.createDataFrame([(1, "MAIL", r"[a-z]+@[a-z]+\.org"), (2, "ID", "(?i)mrn [0-9]+")], "rule_id int, label string, pattern string")
    found = sorted((r.doc_id, r.label, r.span_begin, r.span_end, r.span_text) for r in annotate_regex(notes, rules).collect())
    assert found == [(1, "MAIL", 3, 10, "a@b.org"), (1, "MAIL", 12, 19, "c@d.org"), (2, "ID", 0, 6, "mrn 12"), (2, "ID", 7, 14, "MRN 345")]
