"""Dictionary-compressed WARC archives: write, find revisits, read back.

Each archive starts with a skippable frame that holds its Zstandard dictionary, followed by
one frame per record, so that any record can be read alone.  The dictionary is built from a
bounded sample of the archived records.  Payloads that occur before are written as revisit
records, which carry the payload's digest and length but not the payload.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.common import persisted

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 1_000
#: Bytes of one record that the dictionary may learn from.
SAMPLE_BYTES = 16 << 10
#: An archive ends with the record that takes it past this size.
ARCHIVE_BYTES = 32 << 20
LEAST_REVISIT_BYTES = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def find_revisits(pages: DataFrame, payload: Column, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``pages`` with payload, payload_digest and refers_to: the smallest page with an equal, long enough payload.

    ``refers_to`` is null for that page itself and for payloads under ``least_bytes``.  Only digests that
    occur twice take part in the join, so a payload shared by many pages is one row on its other side.
    """
    binary = F.coalesce(payload.cast("string"), F.lit("")).cast("binary")
    pages = pages.withColumn("payload", binary).withColumn("payload_digest", F.sha2("payload", 256))
    long_enough = pages.where(F.length("payload") >= least_bytes).select("payload_digest", "page_id")
    first = (
        long_enough.groupBy("payload_digest")
        .agg(F.min("page_id").alias("__first_page"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "__first_page")
    )
    joined = pages.join(first, "payload_digest", "left")
    return joined.withColumn(
        "refers_to", F.when(F.col("__first_page") != F.col("page_id"), F.col("__first_page"))
    ).drop("__first_page")


def build_dictionary(pages: DataFrame) -> bytes:
    """A Zstandard dictionary from up to SAMPLE_RECORDS payloads; empty if they are too few to learn from.

    The different payloads with the smallest hashes are taken, wherever they stand in the table,
    and of a long one a piece from a place that its hash picks.
    """
    hashed = pages.where(F.length("payload") > 0).select("payload", F.xxhash64("payload").alias("draw"))
    drawn = hashed.select("draw").distinct().orderBy("draw").limit(SAMPLE_RECORDS).collect()
    if not drawn:
        return b""
    # any block is as likely as the others, so the ends of pages count like their beginnings
    block = F.pmod("draw", F.ceil(F.length("payload") / SAMPLE_BYTES))
    start = (block * SAMPLE_BYTES + 1).cast("int")
    piece = F.substring("payload", start, F.lit(SAMPLE_BYTES)).alias("piece")
    pieces = hashed.where(F.col("draw") <= drawn[-1].draw).select("draw", piece).distinct()
    sample = [bytes(r.piece) for r in pieces.orderBy("draw").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(
    run: uuid.UUID, date: str, page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, length: int
) -> bytes:
    """One WARC record.  A revisit's block is the HTTP header alone.

    Record ids are UUIDs made from the run and the page, so a revisit can name a record of another archive.
    The pages' own ids stand in further fields.
    """
    record_id = lambda page: f"<urn:uuid:{uuid.uuid5(run, str(page))}>"
    revisit = refers_to is not None
    block = _HTTP.format(length).encode() + (b"" if revisit else payload)
    uri = "".join(c for c in url or "" if c not in "\r\n")
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"Page-ID: {page_id}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        header += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to)}",
            f"Refers-To-Page-ID: {refers_to}",
        ]
    return "\r\n".join([*header, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it; a plain path is a shared mount."""
    return fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)


def write(pages: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """Archive pages that ``find_revisits`` prepared; returns one row per archive: path, n_records.

    Every attempt at a task writes files of its own, and only those that the returned table
    names belong to the archive, so a repeated task adds nothing twice.  Persist that table
    before reading it, or the pages are written anew.
    """
    columns = {
        "page_id": F.col("page_id"),
        "url": F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string"),
        "payload": F.when(F.col("refers_to").isNull(), F.col("payload")),
        "digest": F.col("payload_digest"),
        "refers_to": F.col("refers_to"),
        "length": F.length("payload"),
    }

    run, date = uuid.uuid4(), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=known).compress
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for first in rows:
            name, n = f"{uuid.uuid4().hex}.warc.zst", 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                for row in chain([first], rows):
                    out.write(pack(record(run, date, *row)))
                    n += 1
                    if out.tell() >= ARCHIVE_BYTES:
                        break
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})

    rows = pages.select(*[value.alias(name) for name, value in columns.items()])
    return rows.mapInArrow(archive, "path string, n_records long")


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record of an archive, in order."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    known = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if size else None
    source = io.BytesIO(archive)
    source.seek(8 + size)
    reader = io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=known).stream_reader(source, read_across_frames=True), 1 << 20
    )
    while reader.readline():  # the version line
        header = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            header[name] = value
        yield header, reader.read(int(header["Content-Length"]))
        reader.read(4)


def read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per record of the named archives; a revisit has no payload but its digest and length.

    A response's digest and length are taken from the payload itself.
    """
    schema = (
        "page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    )
    names = [part.split(" ")[0] for part in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for content in batch.column("content"):
                for header, block in records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, page = header["WARC-Type"], header["Page-ID"]
                    if kind == "revisit":
                        size = int(http.rpartition(b": ")[2])
                        digest, body = header["WARC-Payload-Digest"].removeprefix("sha256:"), None
                    else:
                        size, digest, body = len(payload), hashlib.sha256(payload).hexdigest(), payload
                    out.append((page, kind, header.get("Refers-To-Page-ID"), size, digest, body))
                    if len(out) >= 1000:
                        yield _batch(out, names)
                        out = []
        if out:
            yield _batch(out, names)

    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(paths).select("content").mapInArrow(parse, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)


def archive_and_read(pages: DataFrame, payload: Column, folder: str) -> DataFrame:
    """Write all pages to archives below ``folder``, then read those back.

    The driver holds the archives' names, as it does for any folder that Spark reads.
    """
    text = F.coalesce(payload.cast("string"), F.lit(""))
    dictionary = build_dictionary(pages.select(text.cast("binary").alias("payload")))
    written = persisted(write(find_revisits(pages, payload), folder, dictionary))
    return read(pages.sparkSession, [r.path for r in written.select("path").collect()])
