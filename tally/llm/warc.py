"""Web archives written from a table and read back as a table of record chunks.

Writing: every task streams its rows into one WARC file of the target folder, one
gzip member per record, and feeds payloads to the compressor slice by slice.  The
tasks' results name the files that are complete, so what a lost executor left
half-written is never read.

Reading: a record becomes one row per chunk of its payload with the record's
number, the chunk's number, and the size and SHA-1 digest of the payload up to
there.  No record is held in memory as a whole, and the last chunk has the
digest of all of it.

Of records with equal payloads one is stored in full; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text import open_store
from tally.session import scratch_folder, stored

#: Bytes of a payload that are handled, or become one row, at a time.
CHUNK = 1 << 20
#: Bytes of chunk rows that are sent on together.
BATCH = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = re.compile(rb"<urn:x-page:(-?\d+)>")
CHUNK_COLUMNS = pa.schema([
    ("archive", pa.string()), ("record_no", pa.int64()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("chunk_no", pa.int64()), ("data", pa.binary()), ("bytes_so_far", pa.int64()),
    ("digest_so_far", pa.string())])
CHUNK_SCHEMA = ("archive string, record_no long, page_id long, record_type string, refers_to long, "
                "chunk_no long, data binary, bytes_so_far long, digest_so_far string")


def _record_name(page_id: int | None) -> str:
    return f"<urn:x-page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _header(page_id, url, size: int, digest: str, refers_to, date: str) -> bytes:
    """Record header, and the HTTP header that comes before the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_name(page_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url and (url := "".join(url.split())):
        lines.append(f"WARC-Target-URI: {url}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_name(refers_to)}"]
    lines.append(f"Content-Length: {len(http) + (size if refers_to is None else 0)}")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode("utf-8", "replace")


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages(page_id, url, payload, digest, refers_to)``; returns ``(archive, records)``.

    ``digest`` is the payload's SHA-1 in hexadecimal.  The returned table must be
    stored before it is used: each evaluation writes new files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, records, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            payloads = batch.column("payload").cast(pa.large_binary())
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")))
            for (page_id, url, digest, refers_to), payload in zip(rows, payloads):
                view = memoryview(payload.as_buffer())
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                out.write(pack.compress(_header(page_id, url, len(view), digest, refers_to, date)))
                for at in range(0, len(view) if refers_to is None else 0, CHUNK):
                    out.write(pack.compress(view[at:at + CHUNK]))
                out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records])],
                                             ["archive", "records"])
    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(
        write, "archive string, records long")


def _headers(stream) -> dict[bytes, bytes]:
    found = {}
    while (line := stream.readline().strip()):
        name, _, value = line.partition(b":")
        found[name.strip().lower()] = value.strip()
    return found


def read_chunks(stream, archive: str, chunk: int = CHUNK) -> Iterator[tuple]:
    """Chunk rows of one archive, in order; an empty payload is one empty chunk.

    The single row of a revisit has no data; its size and digest are those that the
    record states for the payload it refers to.
    """
    record_no = 0
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        left = int(head[b"content-length"])
        start = stream.tell()
        stream.readline()
        http = _headers(stream)
        left -= stream.tell() - start
        page_id, refers_to = (int(m[1]) if (m := ID.fullmatch(head.get(k, b""))) else None
                              for k in (b"warc-record-id", b"warc-refers-to"))
        kind = head[b"warc-type"].decode()
        if kind == "revisit":
            yield (archive, record_no, page_id, kind, refers_to, 0, None, int(http[b"content-length"]),
                   head[b"warc-payload-digest"].decode().removeprefix("sha1:"))
        else:
            digest, size, number = hashlib.sha1(), 0, 0
            while left or not number:
                data = stream.read(min(chunk, left))
                if left and not data:
                    raise EOFError(f"{archive}: record {record_no} ends early")
                digest.update(data)
                size, left = size + len(data), left - len(data)
                yield (archive, record_no, page_id, kind, refers_to, number, data, size,
                       base64.b32encode(digest.digest()).decode())
                number += 1
        record_no += 1


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of all archives named by ``archives(archive)``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = open_store(archive)
                rows, size = [], 0
                with store.open_input_stream(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_chunks(stream, archive):
                        rows.append(row)
                        size += len(row[6] or b"") + 200
                        if size > BATCH:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK_COLUMNS)], schema=CHUNK_COLUMNS)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK_COLUMNS)], schema=CHUNK_COLUMNS)
    return archives.select("archive").mapInArrow(read, CHUNK_SCHEMA)


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages(page_id, url, html)`` as payloads, each with the page that already holds the same one.

    Among equal payloads of at least ``least_bytes`` bytes the smallest ``page_id``
    has no reference; nor have rows that repeat that id, and rows without id.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    held = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                  .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select("digest", "first"), "equal-payloads")
    return rows.join(held, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first")


def archived_records(pages: DataFrame, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)``, read all back, and describe them.

    Null pages have an empty payload.  Repeated rows have a record each.  Further
    columns are ignored.  The archives stay in the session's scratch folder.
    """
    folder = scratch_folder(pages.sparkSession, "archives")
    archives = stored(write_archives(with_references(pages, least_bytes), folder, date), "archive-list")
    chunks = read_archives(archives.repartition(max(1, archives.count())))
    last = F.max_by(F.struct("page_id", F.col("bytes_so_far").alias("payload_bytes"),
                             F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"), "chunk_no")
    return chunks.drop("data").groupBy("archive", "record_no").agg(last.alias("r")).select("r.*")
