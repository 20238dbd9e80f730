from itertools import accumulate

from pyspark.sql import functions as F

from notespark.functions.text import running_sums
from notespark.operators.sentences import segment_sentences
from notespark.operators.tokens import tokenize_notes


def notes(spark, texts):
    return spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "doc_id bigint, doc_type int, text string")


def test_sentences(spark):
    df = notes(spark, ["One. Two!  3.5 mg\nEnd", "Dr. Roe left.", "😀 ok.\r\nFin", " \n ", "", None])
    got = {}
    for r in segment_sentences(df).orderBy("doc_id", "seq").collect():
        got.setdefault(r.doc_id, []).append((r.span_begin, r.span_end))
    assert got == {0: [(0, 4), (5, 9), (11, 17), (18, 21)], 1: [(0, 3), (4, 13)], 2: [(0, 5), (7, 10)]}


def test_tokens(spark):
    df = notes(spark, ["Ada-Roe, 3x 😀é!", "", None])
    got = [(r.seq, r.span_begin, r.span_end, r.token) for r in tokenize_notes(df).orderBy("seq").collect()]
    assert got == [(0, 0, 3, "Ada"), (1, 4, 7, "Roe"), (2, 9, 11, "3x"), (3, 13, 14, "é")]


def test_running_sums_of_short_and_long_arrays(spark):
    lists = [[(i * 7) % 5 for i in range(n)] for n in (0, 1, 15, 16, 17, 256, 257, 4097, 70_000)]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, x array<int>")
    found = dict(frame.select("i", running_sums(F.col("x"), lambda n: n + 1)).collect())
    assert found == {i: list(accumulate(n + 1 for n in x)) for i, x in enumerate(lists)}
