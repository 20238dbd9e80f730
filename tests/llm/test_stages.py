import re

import numpy as np
from tokenizers import Tokenizer

from notespark.llm.decontamination import drop_leaks
from notespark.llm.language_id import keep_known_languages
from notespark.llm.packing import pack_texts
from notespark.llm.secret_scan import mask_secrets
from notespark.llm.simhash import drop_near_copies
from notespark.llm.storage import written
from notespark.llm.token_ids import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prepared(docs, benchmark):
    """All stages, each over what the one before it left."""
    for stage in (keep_known_languages, drop_near_copies, lambda d: drop_leaks(d, benchmark), mask_secrets,
                  lambda d: pack_texts(d, keep_ids=True)):
        docs = written(stage(docs))
    return docs


def test_sequences_decode_to_the_masked_texts(spark, words):
    """Texts and the credential are made up; ids are null or repeated."""
    item = words(20, 99)
    secret = "AKIA" + "Q7RT2M" * 3
    kept = [words(60, i) for i in range(12)] + [f"{words(40, 50)} {secret} {words(5, 51)}"]
    rows = [(None if i % 4 == 0 else i // 2, t, ["en", "und", None][i % 3], "s", 1) for i, t in enumerate(kept)]
    rows += [(3, kept[5], "en", "copy", 1), (None, f"{words(30, 60)} {item} {words(30, 61)}", "en", "leak", 1),
             (4, None, "en", "s", 1), (5, " 12 \n", "en", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    pieces = prepared(docs, benchmark).collect()
    by_place = sorted(pieces, key=lambda r: (r.sequence_id, r.offset))
    ids = np.frombuffer(b"".join(r.ids for r in by_place), "<u4").tolist()
    tokenizer, texts, own = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), [], []
    for i in ids:
        if i:
            own.append(i)
        else:
            texts.append(tokenizer.decode(own, skip_special_tokens=False))
            own = []
    assert sorted(texts) == sorted(re.sub(secret, "[SECRET]", t) for t in kept)
    empty = docs.where("false")
    assert prepared(empty, benchmark).count() == 0


def test_leaks_are_judged_by_row(spark, words):
    item = words(20, 1)
    docs = spark.createDataFrame([(None, item, "a"), (1, item, "b"), (1, words(20, 2), "c"), (None, None, "d")],
                                 "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    assert sorted(r.item_id for r in drop_leaks(docs, benchmark).collect()) == ["c", "d"]
    assert drop_leaks(docs, benchmark.where("false")).count() == 4
