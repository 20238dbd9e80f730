"""Token ids of documents in files of directly addressable codes.

An id is split into chunks of eight bits.  The first level of a file holds the
lowest chunk of every id, the next level the second chunk of those ids that need
one, and so on.  A bitmap beside each level marks the ids that continue, and a
directory of running bit counts gives an id's place in the next level at once.
Any token is therefore read without decoding the tokens around it.

File layout, little-endian: magic ``DAC1``, number of documents, then per
document its id (int64) and its end in the file's ids (int64), then the levels.
A level is its length (int64), its chunks (uint8), its bitmap (uint8, lowest bit
first) and its directory (uint32, bits set before each block of 64 bytes).  The
last level has the length 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from notespark.llm.storage import files, put_file, shared_folder, table
from notespark.llm.token_ids import encoder, slices, tokenizer_path

MAGIC = b"DAC1"
BLOCK = 64
FILE_IDS = 2_000_000
"""A file is closed once it holds this many ids."""
STRETCH = 500_000
"""Ids that are read at once when all documents of a file are wanted."""
MANIFEST = "file string, first_doc long, n_docs long, n_tokens long"


def encode_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file with the ids of the given documents; ``ends`` are running token counts."""
    out = [MAGIC, np.int64(len(doc_ids)).tobytes(), doc_ids.astype("<i8").tobytes(), ends.astype("<i8").tobytes()]
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK), dtype=np.uint32)
        before = np.cumsum(blocks, dtype=np.uint32) - blocks
        out += [np.int64(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(), bits.tobytes(), before.tobytes()]
        rest = rest[more] >> 8
    return b"".join([*out, np.int64(0).tobytes()])


class TokenFile:
    """Reads one file; ``tokens`` gives the ids at any places."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a token file")
        n = int(np.frombuffer(content, "<i8", 1, 4)[0])
        self.doc_ids = np.frombuffer(content, "<i8", n, 12)
        self.ends = np.frombuffer(content, "<i8", n, 12 + 8 * n)
        self.levels = []
        at = 12 + 16 * n
        while size := int(np.frombuffer(content, "<i8", 1, at)[0]):
            n_bits, at = -(-size // 8), at + 8
            chunks = np.frombuffer(content, np.uint8, size, at)
            bits = np.frombuffer(content, np.uint8, n_bits, at + size)
            before = np.frombuffer(content, "<u4", -(-n_bits // BLOCK), at + size + n_bits)
            self.levels.append((chunks, bits, before))
            at += size + n_bits + before.nbytes

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``, in any order."""
        out = np.zeros(len(places), np.uint32)
        left, at = np.arange(len(places)), np.asarray(places, np.int64)
        for shift, (chunks, bits, before) in enumerate(self.levels):
            out[left] |= chunks[at].astype(np.uint32) << np.uint32(8 * shift)
            byte = at >> 3
            more = (bits[byte] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            left, at, byte = left[more], at[more], byte[more]
            if not len(left):
                break
            at = self._rank(bits, before, at, byte)
        return out

    @staticmethod
    def _rank(bits: np.ndarray, before: np.ndarray, at: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Bits set before each place: the directory's count, then the bytes of its block."""
        low, high = int(byte.min()) // BLOCK * BLOCK, int(byte.max()) + 1
        inside = np.concatenate([[0], np.cumsum(np.bitwise_count(bits[low:high]), dtype=np.int64)])
        block = byte // BLOCK
        rank = before[block] + inside[byte - low] - inside[block * BLOCK - low]
        return rank + np.bitwise_count(bits[byte] & ((1 << (at & 7)) - 1).astype(np.uint8))

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, start within the file, ids) of each document, read in stretches of whole documents."""
        starts = np.concatenate([[0], self.ends[:-1]])
        first = 0
        while first < len(self.ends):
            last = max(first + 1, int(np.searchsorted(self.ends, starts[first] + STRETCH, side="right")))
            ids = self.tokens(np.arange(starts[first], self.ends[last - 1]))
            for doc, a, b in zip(*(x[first:last].tolist() for x in (self.doc_ids, starts, self.ends))):
                yield doc, a, ids[a - starts[first]:b - starts[first]]
            first = last


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, and return the manifest.

    Files are named in ascending order of ``doc_id``.  A null or empty text
    leaves its end id alone; an empty table leaves no file.  Other columns are
    not read.  The manifest (one row a file) is written beside the files and
    completes them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shared, part, n_files = encoder(vocabulary), TaskContext.get().partitionId(), 0
        docs, ids, ends, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal docs, ids, ends, size, n_files
            name = f"ids-{part:06d}-{n_files:05d}.dac"
            all_docs = np.concatenate(docs)
            put_file(folder, name, encode_file(all_docs, np.concatenate(ends), np.concatenate(ids)))
            row = [[name], [int(all_docs[0])], [len(all_docs)], [size]]
            docs, ids, ends, size, n_files = [], [], [], 0, n_files + 1
            return pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["file", "first_doc", "n_docs", "n_tokens"])

        for batch in batches:
            for start, length in slices(batch["text"]):
                some = batch.slice(start, length)
                found, offsets = shared.encode(some["text"])
                ids.append(np.insert(found, offsets[1:], end_id))
                ends.append(size + offsets[1:] + np.arange(1, length + 1))
                docs.append(some["doc_id"].to_numpy())
                size += len(ids[-1])
                if size >= FILE_IDS:
                    yield close()
        if size:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a folder of token files.

    ``start`` counts the ids of all documents before it, in all files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                rows = [(doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc, start, ids in TokenFile(content.as_buffer()).documents()]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows)), *columns],
                                                 ["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    rows = files(spark, folder, "ids-*.dac").mapInArrow(
        read, "file string, doc_id long, place long, n_tokens long, ids_crc32 long")
    # One row a file, so one ordered window over all of them is small.
    before = F.sum("n_tokens").over(W.orderBy("file")) - F.col("n_tokens")
    starts = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file", before.alias("file_start"))
    return rows.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all ``documents`` to token files in the shared folder and summarise each from the files."""
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    out = shared_folder(spark)
    write_token_files(table(spark, folder, "documents"), out, vocabulary, end_id=1)
    return read_token_files(spark, out)
