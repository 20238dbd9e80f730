import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from notespark.llm.packing import complement, cut_pieces, pack, plan
from notespark.llm.storage import shared_folder, written
from notespark.llm.token_files import TokenFile, encode_file, read_token_files, write_token_files
from notespark.llm.token_ids import TokenIds, tokenizer_path

ODD = ["a  b", " a b ", "\n x\n y", "don't  it's", "ΣΑΣ ΌΣ. Σ", "x\x1ey z", "", None, "a\tb  \n c 12 3a b4, !? ?!", "İstanbul ſt ﬁ K",
       "<|endoftext|> hi", "a. b .c  .d\n\nnew", "\x1c a\x1f b", "日本 語です。", " "]


def direct(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_those_of_whole_texts(words):
    texts = [*ODD, words(500)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TokenIds(open(tokenizer_path(name), encoding="utf-8").read())
        for _ in range(2):  # new, then from the cache
            ids, offsets = encoder.encode(pa.array(texts))
            assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == direct(name, texts)


def test_any_token_of_a_file_can_be_read():
    ids = np.random.default_rng(0).integers(0, 2 ** 20, 5000).astype(np.uint32)
    ids[::3] %= 256
    file = TokenFile(encode_file(np.array([3, 9]), np.array([0, 5000]), ids))
    places = np.array([4999, 0, 17, 17, 2500])
    assert file.tokens(places).tolist() == ids[places].tolist()
    assert [(d, s, x.tolist()) for d, s, x in file.documents()] == [(3, 0, []), (9, 0, ids.tolist())]


def test_token_files_round_trip(spark, documents, nothing):
    vocabulary = open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8").read()
    folder = shared_folder(spark)
    assert write_token_files(documents, folder, vocabulary, 1).agg({"n_docs": "sum"}).first()[0] == 10
    start = 0
    rows = documents.orderBy("doc_id").collect()
    for row, ids, got in zip(rows, direct("word_bpe_49k.json", [r.text for r in rows]),
                             read_token_files(spark, folder).orderBy("doc_id").collect()):
        ids = np.array([*ids, 1], "<u4")
        assert tuple(got) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    folder = shared_folder(spark)
    assert write_token_files(nothing, folder, vocabulary, 1).count() == 0


def test_a_gap_is_filled_by_up_to_three_lengths():
    left = np.zeros(21, int)
    left[[3, 7, 10]] = 1
    assert complement(left, 10) == [10]
    assert complement(left, 17) == [10, 7]
    assert sorted(complement(left, 20)) == [3, 7, 10]
    assert complement(left, 6) is None  # one 3 is not two


def test_plans_use_every_piece_once():
    pick = np.random.default_rng(1)
    for capacity in (5, 16, 64):
        for _ in range(40):
            counts = np.append(0, pick.choice([0, 0, 1, 2, 5, 1000], capacity))
            used = np.zeros(capacity + 1, int)
            for n, lengths in plan(counts):
                assert n > 0 and sum(x * k for x, k in lengths.items()) <= capacity
                for x, k in lengths.items():
                    used[x] += n * k
            assert (used == counts).all()


def test_packed_pieces_fill_sequences_without_gaps(documents, nothing):
    vocabulary = open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8").read()
    pieces = written(cut_pieces(documents, vocabulary, 0, capacity=64, keep_ids=True))
    rows = pack(pieces, capacity=64).orderBy("doc_id", "piece").collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    for doc, ids in zip(texts, direct("byte_bpe_50k.json", texts.values())):
        own = [r for r in rows if r.doc_id == doc]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*ids, 0]
        assert all(r.length == 64 for r in own[1:])
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64
    assert len(by_sequence) <= sum(by_sequence.values()) // 64 + 2
    assert pack(written(cut_pieces(nothing, vocabulary, 0))).count() == 0
