"""WARC archives of web pages, compressed record by record with a shared dictionary.

Each task writes one archive. Its first records train a Zstandard dictionary,
which leads the file in a skippable frame; every record then is a frame of its
own, so single records can be read by offset. A payload that several pages
share is stored once, with the page of the largest id; the others are revisit
records that refer to it.

A manifest table lists the archives of the attempts that succeeded. Readers go
by the manifest, so files of a lost or repeated attempt are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; plain paths are local."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit when ``refers_to`` names another page."""
    http = _HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        # White space and control characters would break the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id, URL, type, reference, payload and the full payload's size and digest.

    A response's digest is computed anew from its payload and must agree with
    the header.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page = lambda field: int(fields[field].rpartition(":")[2].rstrip(">")) if field in fields else None
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if kind == "response" else None,
    }


def train_dictionary(records: list[bytes], size: int = 1 << 16) -> zstandard.ZstdCompressionDict:
    """A dictionary learned from records, or made of the last ones where they are too few or too uniform to learn from."""
    try:
        return zstandard.train_dictionary(size, records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ArchiveWriter:
    """Writes records to one archive; the first ``sample_bytes`` of them train its dictionary."""

    def __init__(self, sink, sample_bytes: int = 2 << 20):
        self.sink, self.sample_bytes = sink, sample_bytes
        self.waiting: list[bytes] = []
        self.held = 0
        self.compressor = None

    def add(self, record: bytes) -> None:
        if self.compressor:
            self.sink.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= self.sample_bytes:
            self.start()

    def start(self) -> None:
        """Write the dictionary and the records that trained it."""
        dictionary = train_dictionary(self.waiting)
        data = dictionary.as_bytes()
        self.sink.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for record in self.waiting:
            self.sink.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self.start()


def read_records(source) -> Iterator[bytes]:
    """The records of an archive, one after another, in bounded memory."""
    magic, length = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with its dictionary")
    reader, data = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(length))), b""
    while data := data or source.read(_CHUNK):
        frame = reader.decompressobj()
        record = [frame.decompress(data)]
        while not frame.eof:
            if not (data := source.read(_CHUNK)):
                raise ValueError("the archive ends within a record")
            record.append(frame.decompress(data))
        data = frame.unused_data
        yield b"".join(record)


def mark_revisits(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the page whose record holds this page's payload, null where it is this one.

    Payloads are equal when their SHA-1 digests are. Only digests that occur
    more than once are kept to join with, in a table under ``folder``, so that
    its size is known before the join is planned.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("_digest"))
    shared = (
        keyed.filter(F.octet_length("html") >= min_bytes)
        .groupBy("_digest")
        .agg(F.max("page_id").alias("_holder"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    shared.select("_digest", "_holder").write.parquet(f"{folder}/shared_payloads")
    holders = spark.read.parquet(f"{folder}/shared_payloads")
    refers_to = F.when(F.col("_holder") != F.col("page_id"), F.col("_holder"))
    return keyed.join(holders, "_digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and return the manifest.

    ``folder`` is a new folder on storage that the executors share. The
    manifest has one row for each archive: its path, records and bytes. Null
    pages have an empty payload. Payloads below ``min_revisit_bytes`` are
    stored with every page. Rows that repeat both id and payload are each
    stored; a null url is left out of the record; other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, records, path = None, 0, f"{folder}/archives/{uuid.uuid4().hex}.warc.zst"
        for batch in batches:
            if writer is None:
                store, place = open_store(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(place, compression=None)
                writer = ArchiveWriter(sink)
            for page_id, url, html, holder in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                writer.add(write_record(page_id, url, html.encode(), holder and int(holder), date))
                records += 1
        if writer:
            writer.close()
            size = sink.tell()
            sink.close()
            yield pd.DataFrame({"archive": [path], "records": [records], "bytes": [size]})

    # As text, since pandas would round large ids next to nulls.
    marked = mark_revisits(pages, folder, min_revisit_bytes).withColumn("refers_to", F.col("refers_to").cast("string"))
    marked.mapInPandas(archive, "archive string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives in ``manifest``.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url and, with ``payloads``, payload (null for revisits). Bytes and digest
    are those of the full payload, for revisits too.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", *["payload"] * payloads]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["archive"]):
            store, place = open_store(path)
            with store.open_input_stream(place, compression=None) as source:
                rows, held = [], 0
                for record in read_records(source):
                    rows.append(parse_record(record))
                    held += len(record) if payloads else 200
                    if held >= 32 << 20:
                        yield _frame(rows, columns)
                        rows, held = [], 0
                yield _frame(rows, columns)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    # One archive a task: an archive is as large as the task that wrote it.
    count = max(1, manifest.count())
    return manifest.select("archive").repartition(count).mapInPandas(records, schema + ", payload binary" * payloads)


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns, dtype=object)
    return frame.assign(refers_to=pd.array([row["refers_to"] for row in rows], dtype="Int64"))


def archive_pages(pages: DataFrame, folder: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``pages`` to archives under ``folder`` and read every record back, without payloads."""
    return read_archives(write_archives(pages, folder), payloads=False)
