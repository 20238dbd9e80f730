"""Token ids of whole texts with the ``tokenizers`` library, word by word.

Running a vocabulary over every text repeats the same work for every word.  Here
a text is cut before each space that follows a non-space character.  Byte-level
and word-end vocabularies always start a new piece there, so the ids of a text
are the ids of its pieces in order.  Each worker encodes a distinct piece once and
keeps its ids in a cache of bounded size.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = "\x1e"
"""Marks the cuts; a text that holds this character itself is encoded in one piece."""
SPACE = r"\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}"
CACHED_PIECES = 700_000
"""A worker empties its cache of pieces beyond this number."""
BATCH_BYTES = 4_000_000
"""Texts are encoded in slices of about this many bytes, so memory is bounded."""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of row ranges with about ``most`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right"))
        yield start, max(stop, start + 1) - start
        start = max(stop, start + 1)


SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def small_letters(texts: pa.Array) -> pa.Array:
    """``texts`` (large strings without nulls) with A to Z as small letters."""
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or limits[0] == limits[-1]:
        return texts
    data = texts.buffers()[2].slice(limits[0], limits[-1] - limits[0]).to_pybytes().translate(SMALL)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(limits - limits[0]), pa.py_buffer(data)])


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str, cached: int = CACHED_PIECES) -> TokenIds:
    """The encoder of a vocabulary; all tasks that a Python worker runs share it.

    It stays in the worker's memory, so steps that others follow should cache fewer pieces."""
    return TokenIds(vocabulary, cached)


class TokenIds:
    """Encodes Arrow string arrays.

    Words of letters alone go straight to the vocabulary's model, which skips
    most of the library's cost for a piece; all other pieces take its full path."""

    def __init__(self, vocabulary: str, cached: int = CACHED_PIECES):
        self.cached = cached
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = self._full([" a"]) == self._full(["a"])
        self.marks = dict(zip(".,;:!?", self._full(list(".,;:!?"))))
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("Aa") == "aa"
        # Byte-level vocabularies write byte b as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.as_bytes = {b: chr(256 + i) for i, b in enumerate(hidden)}
        self._forget()

    def _full(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _shown(self, words: list[str]) -> list[tuple[bool, str]]:
        """(whether it is letters alone, the form that the model knows) of words with other letters than ASCII."""
        normalizer = self.tokenizer.normalizer
        if normalizer:
            whole = normalizer.normalize_str(" ".join(words)).split(" ")
            words = whole if len(whole) == len(words) else [normalizer.normalize_str(w) for w in words]
        coded = " ".join(words).encode().decode("latin-1").translate(self.as_bytes).split(self.as_bytes[32])
        return [(w.isalpha(), c) for w, c in zip(words, coded)]

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        tokenize, marks = self.tokenizer.model.tokenize, self.marks
        before = "" if self.drops_space else self.as_bytes[32]
        ends = [marks.get(piece[-1:], []) for piece in pieces]
        words = [piece[piece[:1] == " ":len(piece) - bool(mark)] for piece, mark in zip(pieces, ends)]
        wide = [w for w in words if not w.isascii() and " " not in w]
        shown = iter(self._shown(wide) if wide else ())
        out: list = []
        rest: list[int] = []
        for piece, word, mark in zip(pieces, words, ends):
            letters, known = (word.isalpha(), word) if word.isascii() else (False, "") if " " in word else next(shown)
            if letters:
                out.append([t.id for t in tokenize(before + known if piece[0] == " " else known)] + mark)
            else:
                rest.append(len(out))
                out.append(None)
        for i, ids in zip(rest, self._full([pieces[i] for i in rest])):
            out[i] = ids
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces to the cache, in a few growing arrays."""
        for i in range(0, len(pieces), 8192):
            some = pieces[i:i + 8192]
            ids = self._ids(some)
            n, first = len(self.known), int(self.ends[len(self.known)])
            ends = first + np.cumsum([len(x) for x in ids])
            if n + len(some) >= len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ends[n + 1:n + 1 + len(some)] = ends
            self.ids[first:ends[-1]] = [y for x in ids for y in x]
            self.known.update(zip(some, range(n, n + len(some))))

    @staticmethod
    def _pieces(texts: pa.Array) -> pa.Array:
        """The pieces of each text, as a list array.

        Where white space stands alone, every space and line feed can be cut at;
        texts with longer runs of it are cut only before a space after a non-space."""
        odd = pc.match_substring_regex(texts, f"[{SPACE}][{SPACE}]|^[{SPACE}]|[{SPACE}]$|{CUT}")
        marked = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), "\n", f"{CUT}\n{CUT}")
        if not pc.any(odd).as_py():
            return pc.split_pattern(marked, CUT)
        whole = pc.match_substring(texts, CUT)
        marked = pc.if_else(odd, pc.replace_substring_regex(
            pc.if_else(odd, texts, ""), f"([^{SPACE}]) ", r"\1" + CUT + " "), marked)
        if not pc.any(whole).as_py():
            return pc.split_pattern(marked, CUT)
        return pa.array([[t] if w else m.split(CUT) for t, m, w in
                         zip(texts.to_pylist(), marked.to_pylist(), whole.to_pylist())],
                        pa.large_list(pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offsets: text i has ids[offsets[i]:offsets[i + 1]]).

        A null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Where case is dropped anyway, fewer pieces differ without it.
        pieces = self._pieces(small_letters(texts) if self.lowers else texts)
        starts = np.asarray(pieces.offsets)
        coded = pieces.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist
        if len(self.known) > self.cached:
            self._forget()
        self._learn([p for p in distinct if p not in self.known])
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(coded.indices)]
        first, length = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(first - before[:-1], length) + np.arange(before[-1])]
        return ids, before[starts]
