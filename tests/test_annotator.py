from decimal import Decimal

from notespark.operators.annotator import TermListAnnotator, apply_annotator
from notespark.operators.dictionary_spans import annotate_dictionary
from notespark.operators.phi_terms import load_phi_terms


class CountingAnnotator:
    """A stateful annotator: numbers the notes it sees within its task."""

    def __init__(self):
        self.seen = 0

    def __call__(self, doc_id, doc_type, text):
        self.seen += 1
        if text:
            yield (doc_id, self.seen, len(text))


def test_factory_runs_once_per_task(spark):
    calls = spark.sparkContext.accumulator(0)

    def factory():
        calls.add(1)
        return CountingAnnotator()

    notes = spark.createDataFrame([(i, 1, "x" * (i % 4)) for i in range(40)],
                                  "doc_id bigint, doc_type int, text string").repartition(4)
    out = apply_annotator(notes, factory, "doc_id BIGINT, nth INT, n_chars INT").collect()
    assert calls.value == 4
    assert sorted(r.doc_id for r in out) == [i for i in range(40) if i % 4]
    assert all(r.n_chars == r.doc_id % 4 for r in out)


def test_annotator_errors_fail_the_job(spark):
    def factory():
        def broken(doc_id, doc_type, text):
            raise ValueError("annotator failed")
        return broken

    notes = spark.createDataFrame([(1, 1, "a")], "doc_id bigint, doc_type int, text string")
    try:
        apply_annotator(notes, factory, "doc_id BIGINT").collect()
    except Exception as e:
        assert "annotator failed" in str(e)
    else:
        raise AssertionError("the job should fail")


def test_term_list_annotator_matches_words_whatever_their_case_and_spacing(spark, tmp_path):
    terms = tmp_path / "terms"
    terms.write_text("ada roe\tNAME\nroe\tNAME\n", encoding="utf-8")  # invented names
    annotate = TermListAnnotator(str(terms))
    texts = ["Ada Roe", "\u0130. ADA  Roe", "Adam Roe", None]
    found = [[(b, e) for _, _, b, e, _ in annotate(1, 1, t)] for t in texts]
    assert found == [[(0, 7), (4, 7)], [(3, 11), (8, 11)], [(5, 8)], []]
    notes = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "doc_id bigint, doc_type int, text string")
    usable = load_phi_terms(spark.createDataFrame([("Ada Roe", "NAME", "l"), ("roe", "NAME", "l")],
                                                  "term string, label string, list_name string"))
    spans = {(r.doc_id, r.span_begin, r.span_end) for r in annotate_dictionary(notes, usable).collect()}
    assert spans == {(i, b, e) for i, own in enumerate(found) for b, e in own}


def test_schema_may_hold_types_with_commas(spark):
    notes = spark.createDataFrame([(1, 1, "a")], "doc_id bigint, doc_type int, text string")
    rows = apply_annotator(notes, lambda: lambda i, t, x: [(i, Decimal("1.25"))], "doc_id BIGINT, v DECIMAL(10,2)").collect()
    assert rows[0].v == Decimal("1.25")
