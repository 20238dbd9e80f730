"""SentencePiece ids of whole texts by vectorised merge rounds.

A byte-pair model joins the best pair of neighbouring symbols again and again.  Its
pieces hold a space only at their beginning, so no pair crosses from one word to the
next and all distinct words of many texts can be merged at once: their symbols lie in
one flat array, and each round joins the best pair of every word wherever it occurs.

One word's joins must come from left to right, since a join can make a pair that is
better than the current one and must be joined first.  A round therefore ends, for
that word, with the first such join (``_until_better``).
"""

from __future__ import annotations

import functools
from collections.abc import Container, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.llm.storage import table
from notespark.llm.token_ids import slices, tokenizer_path

SPACE = "▁"
"""What the model writes for a space; every text starts with one."""
SLICE_BYTES = 4_000_000
NO_PAIR = np.iinfo(np.int32).max
SYMBOL_BITS = 21
"""Bits of a symbol: a piece's id or, beyond these, a character that is no piece."""
FILTER_BITS, MIXER = 21, np.int64(-7046029254386353131)
"""Most pairs are in no piece; a table of hashed pairs sorts them out before the exact search."""
ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


def cut_run(length: int, pieces: Container[int]) -> list[int]:
    """The pieces, by their lengths, that a run of ``length`` spaces becomes.

    All of them rank equally, so the leftmost pair that makes a piece is always joined first."""
    run = [1] * length
    while at := next((i + 1 for i, pair in enumerate(pairwise(run)) if sum(pair) in pieces), 0):
        run[at - 1:at + 1] = [run[at - 1] + run[at]]
    return run


class PieceIds:
    """Encodes and decodes texts with a SentencePiece byte-pair model.

    Raises ValueError for a model whose texts cannot be encoded word by word: one that
    changes characters, has no byte pieces, or has pieces with a space behind a letter."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_proto=model)
        special = (lib.is_unknown, lib.is_control, lib.is_byte, lib.is_unused)
        ids = {lib.id_to_piece(i): i for i in range(lib.get_piece_size()) if not any(f(i) for f in special)}
        bytes_ = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        runs = {len(p): i for p, i in ids.items() if not p.strip(SPACE)}
        whole = {p: i for p, i in ids.items() if len(p) > 1 and p.strip(SPACE)}
        probe = " Aﬁ①  é\t"
        if (lib.normalize(probe) != SPACE + probe.replace(" ", SPACE) or not all(map(lib.is_byte, bytes_))
                or any(SPACE in p[1:] for p in whole) or not ids.keys() >= set("".join(ids))
                or len(run_scores := {lib.get_score(i) for n, i in runs.items() if n > 1}) > 1
                or run_scores and max(run_scores) >= min(map(lib.get_score, whole.values()))
                or cut_run(max(runs), runs) != [max(runs)]):
            raise ValueError("the model cannot be applied word by word")
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.byte_ids = np.array(bytes_, np.int32)
        self.longest_run = max(runs)
        self.spaces = np.array([runs.get(n, 0) for n in range(self.longest_run + 1)], np.int32)
        self.run_starts = np.zeros((self.longest_run + 1, self.longest_run), bool)
        for n in range(1, self.longest_run + 1):
            self.run_starts[n, np.cumsum([0, *cut_run(n, runs)[:-1]])] = True
        self.size = lib.get_piece_size()
        self.symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # The rank of a pair is that of the piece it makes; every way to cut a piece in two makes it.
        by_rank = sorted(whole, key=lambda p: (-lib.get_score(whole[p]), whole[p]))
        self.made = np.array([whole[p] for p in by_rank], np.int32)
        pairs = sorted((ids[p[:k]] << SYMBOL_BITS | ids[p[k:]], rank) for rank, p in enumerate(by_rank)
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs = np.array([k for k, _ in pairs], np.int64)
        self.ranks = np.array([r for _, r in pairs], np.int32)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self._slot(self.pairs)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * MIXER).view(np.uint64) >> np.uint64(64 - FILTER_BITS)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << SYMBOL_BITS | right
        ranks = np.full(len(keys), NO_PAIR, np.int32)
        likely = np.flatnonzero(self.maybe[self._slot(keys)])
        keys = keys[likely]
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[place] == keys
        ranks[likely[found]] = self.ranks[place[found]]
        return ranks

    def _until_better(self, at: np.ndarray, symbols: np.ndarray, words: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The joins ``at`` without those that follow, in their word, one that makes a better pair."""
        made = self.made[best]
        after_join = np.append(False, at[1:] == at[:-1] + 2)
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = np.where(after_join, made, symbols[before])
        better = (self._rank(left, made) < best) & (words[before] == words[at]) & (at > 0)
        better |= (self._rank(made, symbols[after]) < best) & (words[after] == words[at]) & (at + 2 < len(symbols))
        if not better.any():
            return at
        word = words[at]
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        earlier = np.cumsum(better) - better
        return at[earlier == np.repeat(earlier[starts], np.diff(np.append(starts, len(at))))]

    def _merged(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and their words once no pair is left, in order of words."""
        ranks = np.append(self._rank(symbols[:-1], symbols[1:]), NO_PAIR)[:len(symbols)]
        ranks[:-1][words[1:] != words[:-1]] = NO_PAIR
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(words))))
            open_ = best < NO_PAIR
            if not open_.all():
                done.append((symbols[~open_], words[~open_]))
                symbols, words, ranks, best = symbols[open_], words[open_], ranks[open_], best[open_]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            # Of joins that overlap, the first, third and so on count.
            new = np.append(True, at[1:] != at[:-1] + 1)
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0]
            at = self._until_better(at, symbols, words, best[at])
            symbols[at] = self.made[best[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            at = at - np.arange(len(at))  # each join before one moves it by a place
            symbols, words, ranks = symbols[stays], words[stays], ranks[stays]
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = changed[at - 1] = True  # the place behind the last symbol takes the -1 of the first
            near = np.flatnonzero(changed[:-1])
            last = near == len(symbols) - 1
            after = np.where(last, near, near + 1)
            ranks[near] = np.where(last | (words[near] != words[after]), NO_PAIR, self._rank(symbols[near], symbols[after]))
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _as_bytes(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece, written as the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, words
        coded = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
        n = np.ones(len(symbols), np.int64)
        n[odd] = [len(c) for c in coded]
        written_out = np.zeros(len(symbols), bool)
        written_out[odd] = True
        symbols = np.repeat(symbols, n)
        symbols[np.repeat(written_out, n)] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return symbols, np.repeat(words, n)

    def _joined_spaces(self, ids: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of single spaces within a text, written with the longest pieces of spaces."""
        space = ids == self.spaces[1]
        goes_on = np.append(False, space[1:] & space[:-1] & (texts[1:] == texts[:-1]))[:len(ids)]
        if not goes_on.any():
            return ids, texts
        place = np.arange(len(ids))
        offset = (place - np.maximum.accumulate(np.where(goes_on, 0, place))) % self.longest_run
        stretch = np.flatnonzero(offset == 0)
        n = np.diff(np.append(stretch, len(ids)))
        first = np.flatnonzero(self.run_starts[np.repeat(n, n), offset])
        n = np.diff(np.append(first, len(ids)))
        return np.where(space[first], self.spaces[n], ids[first]), texts[first]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offsets: text i has ids[offsets[i]:offsets[i + 1]]).

        Each text's ids stand between the model's begin and end ids.  A null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(texts, " ")
        coded = split.values.dictionary_encode()
        distinct = [SPACE + w for w in coded.dictionary.to_pylist()]
        characters = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)
        words = np.repeat(np.arange(len(distinct), dtype=np.int32), [len(w) for w in distinct])
        symbols, words = self._as_bytes(*self._merged(self.symbols[characters], words))
        starts = np.searchsorted(words, np.arange(len(distinct) + 1))
        # From distinct words back to texts; an empty text has no word, not an empty one.
        code = np.asarray(coded.indices)
        text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))
        filled = pc.binary_length(texts).to_numpy(zero_copy_only=False)[text] > 0
        code, text = code[filled], text[filled]
        n = starts[code + 1] - starts[code]
        ids = symbols[np.repeat(starts[code] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        ids, text = self._joined_spaces(ids, np.repeat(text, n))
        offsets = np.searchsorted(text, np.arange(len(texts) + 1))
        ids = np.insert(ids, np.stack([offsets[:-1], offsets[1:]], axis=1).ravel(), np.tile([self.begin, self.end], len(texts)))
        return ids, offsets + 2 * np.arange(len(texts) + 1)


@functools.lru_cache(maxsize=1)
def piece_ids(model: bytes) -> PieceIds:
    """The encoder of a model; all tasks that a Python worker runs share it."""
    return PieceIds(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every row of ``docs`` (doc_id, text).

    ``ids`` holds the whole text's ids, begin and end ids included, as little-endian
    32-bit integers; ``decoded`` is the text that they stand for.  A null or empty text
    has the begin and end ids alone and an empty ``decoded``.  Repeated rows stay, rows
    without an id too, an empty table gives no rows, and other columns are not read."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_ids(model)
        for batch in batches:
            for start, n in slices(batch["text"], SLICE_BYTES):
                some = batch.slice(start, n)
                ids, offsets = pieces.encode(some["text"])
                decoded = [pieces.library.decode(ids[a:b].tolist()) for a, b in pairwise(offsets.tolist())]
                limits = pa.py_buffer((offsets * 4).astype(np.int64))
                binary = pa.Array.from_buffers(pa.large_binary(), n, [None, limits, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(np.diff(offsets), pa.int64()), binary.cast(pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole texts of all ``documents``, with a digest of the ids and of the decoded text.

    Digests let two releases of a corpus or a model be compared without keeping the ids."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        encoded = encode_texts(table(spark, folder, "documents"), f.read())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
