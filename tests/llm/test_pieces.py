import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from notespark.llm.sentence_pieces import PieceIds, cut_run, document_pieces, encode_texts
from notespark.llm.token_ids import tokenizer_path

# Texts here are made up for the tests.
ODD = ["", " ", None, "a", "  a b ", "▁a", "a▁▁ ▁b▁", "a\x00b", "\ta\n", "ﬁ ①", "<s> a</s>", "日本😀", "\n\n\n", "-" * 50, "a" * 333]


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def same_ids(pieces, texts):
    ids, offsets = pieces.encode(pa.array(texts, pa.string()))
    found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    return found == pieces.library.encode([t or "" for t in texts], add_bos=True, add_eos=True)


def test_ids_equal_those_of_the_library(model):
    pieces, pick = PieceIds(model), random.Random(5)
    parts = [pieces.library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    assert same_ids(pieces, ODD)
    assert same_ids(pieces, [" " * n for n in range(70)] + ["a" + " " * n + "b" for n in range(70)])
    assert same_ids(pieces, ["".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(5000)])
    assert same_ids(pieces, ["".join(pick.choices("abcdef ▁-'=", k=pick.randint(1, 60))) for _ in range(5000)])
    # Repeated parts have many joins of one rank, some of which must wait for a better one.
    assert same_ids(pieces, ["".join(pick.choices(parts, k=2)).replace(" ", "") * pick.randint(2, 40) for _ in range(5000)])


def test_long_words_need_few_rounds(model):
    assert same_ids(PieceIds(model), ["-" * 100_000, "jek" * 30_000, " " * 100_000])


def test_runs_of_spaces_join_from_the_left():
    assert cut_run(5, {1, 2, 3}) == [3, 2]
    assert cut_run(4, {1, 2, 4}) == [4]


def test_encoded_texts_decode_again(spark, documents, nothing, model, library):
    rows = encode_texts(documents, model).orderBy("doc_id").collect()
    texts = [r.text or "" for r in documents.orderBy("doc_id").collect()]
    assert [r.decoded for r in rows] == texts
    for row, text in zip(rows, texts):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True) and row.n_tokens == len(ids)
    assert encode_texts(nothing, model).count() == 0


def test_documents_have_the_digests_of_the_library(spark, data_dir, library):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in document_pieces(spark, folder).collect():
        ids = library.encode(texts.pop(row.doc_id), add_bos=True, add_eos=True)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert not texts
