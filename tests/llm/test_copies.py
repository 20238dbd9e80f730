import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from notespark.llm.components import components
from notespark.llm.decontamination import find_leaks
from notespark.llm.repeats import remove_repeats
from notespark.llm.simhash import Forest, drop_near_copies, fingerprint, join_linked, near_copies


def without_repeats(texts, length=200):
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        yield bytes(b for b, g in zip(text, gone) if not g), len(text), int(gone.sum()), runs


def test_repeated_strings_go_wherever_they_stand(spark, documents, nothing, words):
    passage = words(60, 9)
    texts = [r.text for r in documents.orderBy("doc_id").collect()] + [
        f"{words(30, 4)} {passage} {words(9, 5)}", passage, f"{passage[3:]}{words(80, 6)}{passage[:-5]}",
        "ab" * 400, "x" * 199, "x" * 201, "é" * 300, passage[:199], words(300, 7), words(300, 7)[1:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = remove_repeats(docs).orderBy("doc_id").select("kept", "n_bytes", "n_removed", "n_spans").collect()
    assert [(bytes(r.kept), *r[1:]) for r in got] == list(without_repeats([(t or "").encode() for t in texts]))
    # The same when every anchor counts as common and its strings are compared one by one.
    alone = remove_repeats(docs.where("doc_id < 18"), common_anchor=0).orderBy("doc_id").select("kept", "n_bytes", "n_removed", "n_spans")
    assert [(bytes(r.kept), *r[1:]) for r in alone.collect()] == list(without_repeats([(t or "").encode() for t in texts[:18]]))
    assert remove_repeats(nothing).count() == 0
    assert "start" in remove_repeats(documents).columns


def test_trees_find_all_codes_within_the_radius():
    pick = np.random.default_rng(0)
    base = pick.integers(0, 2 ** 63, 40).astype(np.uint64)
    codes = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c))
                                              for b, c in pick.integers(0, 62, (12, 2)))]))
    shard = np.sort(pick.integers(0, 3, len(codes)))
    found = {(int(a), int(b)) for x, y in Forest(shard, codes).links(3) for a, b in zip(x, y)}
    assert found == {(a, b) for a in range(len(codes)) for b in range(a)
                     if shard[a] == shard[b] and int(codes[a] ^ codes[b]).bit_count() <= 3}
    assert join_linked(6, iter([(np.array([5, 3]), np.array([4, 2])), (np.array([4]), np.array([3]))])).tolist() == [0, 1, 2, 2, 2, 2]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "one long, other long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)} | {201: 200}
    assert components(spark.createDataFrame([], "one long, other long")).count() == 0


def test_near_copies_share_the_smallest_id(spark, documents, nothing, words):
    long = words(2000, 8).split()
    near = " ".join([*long[:-1], "changed"])
    docs = documents.select("doc_id", "text").union(
        spark.createDataFrame([(20, " ".join(long)), (21, near), (22, near.upper())], "doc_id long, text string"))
    rows = near_copies(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    codes = {i: fingerprint(t or "") for i, t in texts.items()}
    groups = {i: {i} for i in codes}
    for a in codes:
        for b in codes:
            if (codes[a] ^ codes[b]).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for i in groups[b]:
                    groups[i] = groups[a]
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{c:016x}", min(groups[i])) for i, c in codes.items()}
    assert {r.doc_id for r in rows if r.component_id == 20} == {20, 21, 22}
    assert near_copies(nothing).count() == 0
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows if r.doc_id < 20}


def test_one_row_of_each_group_stays_whatever_its_id(spark, words):
    one, other, third = words(300, 1), words(300, 2), words(300, 3)
    rows = [(1, one), (1, one), (2, one), (1, other), (None, other), (None, third), (None, third)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (1, other), (None, third)], key=str)


def test_copied_and_paraphrased_items_are_found(spark, documents, nothing, words):
    items = {i: words(20 + 3 * i, 50 + i) for i in range(12)}
    changed = {i: " ".join("other" if k % 6 == 2 else w for k, w in enumerate(t.split())) for i, t in items.items()}
    rows = [(100 + i, f"{words(31 + i, i)} {t} {words(90, 70 + i)}") for i, t in items.items()]
    rows += [(200 + i, f"{words(17 + i, 90 + i)} {t.upper()} {words(40, i)}") for i, t in changed.items()]
    rows += [(300 + i, words(400, 300 + i)) for i in range(60)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, "!?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert {(100 + i, i) for i in items} <= found
    assert len({(200 + i, i) for i in items} & found) >= 0.9 * len(items)
    assert found <= {(base + i, i) for i in items for base in (100, 200)}
    assert find_leaks(nothing, benchmark).count() == find_leaks(docs, benchmark.where("false")).count() == 0


def test_exact_copies_of_short_items_are_found_at_every_offset(spark, words):
    items = {n: words(n, 400 + n) for n in range(4, 21)}
    rows = [(100 * n + at, f"{words(40 + at, 100 * n + at)} {t} {words(60, 5000 + 100 * n + at)}")
            for n, t in items.items() for at in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.similarity) for r in find_leaks(docs, spark.createDataFrame(
        [*items.items()], "item_id long, text string")).collect()}
    assert {(100 * n + at, n, 1.0) for n in items for at in range(16)} <= found


def test_paraphrases_down_to_the_limit_are_found(spark, words):
    # Up to 45 % of an item's words are replaced, at random places before its last five.
    pick, rows, items = random.Random(0), [], {i: words(20 + i % 40, 700 + i) for i in range(80)}
    for i, text in items.items():
        for percent in (30, 35, 40, 45):
            changed = text.split()
            for k in pick.sample(range(len(changed) - 5), len(changed) * percent // 100):
                changed[k] = f"other{k}"
            rows.append((100 * i + percent, f"{words(30 + i % 16, i)} {' '.join(changed)} {words(50, 900 + i)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(
        [*items.items()], "item_id long, text string")).collect()}
    assert found == {(doc, doc // 100) for doc, _ in rows}


def test_digest_of_what_remains_is_that_of_the_bytes(documents):
    row = remove_repeats(documents).where("doc_id = 9").select("kept", F.sha2("kept", 256).alias("h")).first()
    assert row.h == hashlib.sha256(row.kept).hexdigest()
