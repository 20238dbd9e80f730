"""WARC archives of web pages: written in page order by many tasks, and read back.

Pages are sorted by id over all tasks.  Each task writes its records to files that
roll at a compressed size.  A file is written under a temporary name and renamed
when whole, and a manifest of all files completes the archive.  Headers and digests
are made anew from the pages, so equal pages in equal ranges give equal files.
Every record is a gzip member of its own and can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.llm.storage import files, put_file, shared_folder, table

FILE_BYTES = 32_000_000
"""A file is closed once its compressed records reach this size."""
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, first_page long, n_records long, n_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEVEL = 1


def record(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": str(len(block))}.items())
    press = zlib.compressobj(LEVEL, wbits=31)
    return press.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + press.flush()


def page_record(page: int, url: str | None, payload: bytes, original: int | None, date: str = DATE) -> bytes:
    """The response of a page, or a revisit record that refers to the page ``original``.

    A revisit keeps the HTTP headers, and so the payload's length, without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>",
              "WARC-Date": date, "WARC-Target-URI": quote(url or f"urn:page:{page}", safe="/:?#[]@!$&'()*+,;=%~"),
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()}
    if original is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": SAME_PAYLOAD}
    return record(fields, block)


def repeated_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload an earlier page already has.

    Only digests are compared and moved.  Payloads below ``least_bytes`` are not repeated."""
    marked = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                          F.octet_length(F.coalesce("html", F.lit(""))).alias("size")).where(F.col("size") >= least_bytes)
    first = marked.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return marked.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to")


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the manifest.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the smallest id
    is a response and the others revisit it.  A null html counts as empty, a null url
    becomes an identifier made from the page's id.  An empty table leaves no file."""
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, n_files, held, size, first, original = TaskContext.get().partitionId(), 0, [], 0, None, {}

        def close() -> pa.RecordBatch:
            nonlocal n_files, held, size
            name = f"pages-{part:06d}-{n_files:05d}.warc.gz"
            info = record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{name}>", "WARC-Date": DATE,
                           "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
            content = b"".join([info, *held])
            put_file(folder, name, content)
            row = [[name], [first], [len(held)], [len(content)]]
            n_files, held, size = n_files + 1, [], 0
            return pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["file", "first_page", "n_records", "n_bytes"])

        for batch in batches:
            for page, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                page = page.as_py()
                if refers_to.is_valid:  # comes right before its page
                    original = {page: refers_to.as_py()}
                    continue
                if not held:
                    first = page
                held.append(page_record(page, url.as_py(), (html.as_py() or "").encode(), original.get(page)))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield close()
        if held:
            yield close()

    # The references travel with the pages, so that the texts are moved once.
    mixed = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        repeated_pages(pages, least_bytes), allowMissingColumns=True)
    ordered = mixed.repartitionByRange("page_id").sortWithinPartitions("page_id", F.desc_nulls_last("refers_to"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def members(content: memoryview, step: int = 1 << 16) -> Iterator[bytes]:
    """The unpacked gzip members of a file."""
    at = 0
    while at < len(content):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if at >= len(content):
                raise ValueError("a record is cut off")
            parts.append(unpack.decompress(content[at:at + step]))
            at += min(step, len(content) - at) - len(unpack.unused_data)
        yield b"".join(parts)


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of a record."""
    parse = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = parse(head)
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Type"] == "warcinfo":
        return fields, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, parse(http), payload


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each page record of an archive; a response's digest is computed from its payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda name: int(name.rpartition(":")[2].rstrip(">"))
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, http, payload in map(read_record, members(memoryview(content.as_buffer()))):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response":
                        if digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                            raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
                    origin = fields.get("WARC-Refers-To")
                    rows.append((page(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, fields["WARC-Type"],
                                 page(origin) if origin else None))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [f.split()[0] for f in RECORDS.split(", ")])

    spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")  # an archive without a manifest is not complete
    return files(spark, folder, "pages-*.warc.gz").select("content").mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` in the shared folder and list the records read back from there."""
    out = shared_folder(spark)
    write_warc(table(spark, folder, "pages"), out)
    return read_warc(spark, out)
