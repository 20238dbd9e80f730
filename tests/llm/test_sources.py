import os
import re
from collections import Counter, defaultdict

import pytest

from notespark.llm.source_divergence import source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs):
    """Term by term and pair by pair, in whole numbers of any size."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = TERMS.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    kept = {lang: sorted(t for t, n in c.items() if n >= 3) for lang, c in in_docs.items()}

    def shares(lang, own):
        total = sum(own[t] for t in kept[lang])
        return {t: 1 + 10 ** 9 * (own[t] + 1) // (total + len(kept[lang])) for t in kept[lang]}

    p = {g: shares(g[0], c) for g, c in counts.items()}
    rows = set()
    for (lang, source), own in p.items():
        f = lambda t, q: (own[t] - q[t]) ** 2 // q[t]
        q = shares(lang, sum((c for g, c in counts.items() if g[0] == lang), Counter()))
        parts = {"pair": [(-sum(f(t, other) for t in own), s) for (la, s), other in p.items() if la == lang and s != source],
                 "term": [(-f(t, q), t) for t in own if counts[lang, source][t] and own[t] > q[t]]}
        for part, items in parts.items():
            ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))[:200 if part == "term" else None]
            rows |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return rows


@pytest.fixture
def docs(words):
    """Made-up texts of a few sources, one of them with a third of all rows."""
    rows = [("en", f"s{i % 3 and i % 7}", words(30, i % 50) + f" Mark{i % 5} ÉTÉ été x_y") for i in range(150)]
    rows += [("de", "only", words(20, i)) for i in range(5)] + [("fr", "few", "un deux"), ("fr", "other", None)]
    return rows + [(None, None, "a b c"), ("", "", "a b"), ("", None, "A!b"), ("", "x", " 123 \n")]


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_audit_equals_brute_force(spark, docs, digest_bits):
    """Also where many terms share a digest."""
    table = spark.createDataFrame([(*d, "k", 1) for d in docs], "lang string, source string, text string, term string, n int")
    found = [tuple(r) for r in source_divergence(table.repartition(4), digest_bits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(docs)


def test_audit_of_a_whole_table(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = [(r.lang, r.source, r.text) for r in table.collect()]
    assert {tuple(r) for r in source_divergence(table).collect()} == brute_force(rows)
    assert source_divergence(table.where("false")).count() == 0
