"""Web archives in WARC format with Zstandard compression.

An archive starts with a skippable frame that holds the compression dictionary;
then every record is a frame of its own.  Pages with the same long payload are
archived once: the other records are revisits, which keep the payload's length
and digest and refer to the record that holds it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the skippable frame that holds a dictionary; the frame's length follows.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLE_RECORDS = 100
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 16
LEAST_REVISIT_BYTES = 1000

WRITTEN = "path string, n_records bigint"
READ = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
        "payload_bytes bigint, payload binary")


def page_records(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): ``refers_to`` is the page with the same payload to revisit, or null.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id holds the payload.  Rows that repeat this page_id hold
    it too; so do all rows if none has a page_id.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return rows.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        headers.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for records like these; where they are too few to train one, their beginnings serve as it."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(r[:1000] for r in records)[:DICTIONARY_BYTES] or b"WARC/1.1")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``page_records`` as archives in ``folder``; returns (path, n_records) of each archive.

    ``folder`` must be shared by all machines (any address that Arrow's file
    systems can open).  Archives have fresh names and are listed only by the
    task that finished, so a repeated task leaves no record twice.  Store the
    result before using it more than once: each evaluation writes anew.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                yield format_record(*(x.as_py() for x in row), date)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        records = rows(batches)
        first = list(islice(records, SAMPLE_RECORDS))
        while first:
            dictionary = train_dictionary(first)
            compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            name, n, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0, 0
            with system.open_output_stream(f"{root}/{name}", compression=None) as out:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
                for record in chain(first, records):
                    n, size = n + 1, size + out.write(compressor.compress(record))
                    if n >= len(first) and size >= ARCHIVE_BYTES:
                        break
            first = list(islice(records, SAMPLE_RECORDS))
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], ["path", "n_records"])

    folder = folder if re.match(r"\w+://|\w+:/", folder) else f"file://{folder}"
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    return records.mapInArrow(write, WRITTEN)


def frames(source, dictionary: zstandard.ZstdCompressionDict) -> Iterator[bytes]:
    """The content of each frame of a stream, one after another."""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    chunk = source.read(CHUNK)
    while chunk:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not chunk:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(chunk))
            chunk = frame.unused_data if frame.eof else source.read(CHUNK)
        yield b"".join(parts)
        chunk = chunk or source.read(CHUNK)


def parse_headers(head: bytes, version: bytes) -> dict[str, str]:
    first, *lines = head.split(b"\r\n")
    if not first.startswith(version):
        raise ValueError(f"not a {version.decode()} header: {first[:40]!r}")
    return {k.lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """Headers and payload of a record; raises ValueError where a header, a length or a digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    headers = parse_headers(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    length = int(headers.get("content-length", -1))
    if not found or missing or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"bad record {headers.get('warc-record-id')}: missing {sorted(missing)}, {len(rest)} bytes for {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    n_bytes = int(parse_headers(http, b"HTTP/1.")["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and (len(payload) != n_bytes or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} differs from its length or digest")
    return {"record_id": headers["warc-record-id"], "record_type": headers["warc-type"],
            "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": n_bytes,
            "payload": payload if headers["warc-type"] == "response" else None}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, one archive at a time in each task, validated as it is read."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = FileSystem.from_uri(path)
            with system.open_input_stream(name, compression=None) as source:
                magic, length = struct.unpack("<II", source.read(8))
                if magic != DICTIONARY_MAGIC:
                    raise ValueError(f"{path} does not start with a dictionary")
                rows, size = [], 0
                for record in frames(source, zstandard.ZstdCompressionDict(source.read(length))):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, READ)


def page_id_of(column: str):
    """The page_id that a record id names, or null."""
    return F.nullif(F.regexp_extract(column, r"urn:page:(-?\d+)", 1), F.lit("")).cast("long")
