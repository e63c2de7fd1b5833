"""Write pages as WARC archives of Zstandard frames, and read such archives back.

An archive starts with a skippable frame that holds its dictionary. Each record is a frame of its own, so
a reader holds one record at a time and can start at any of them. A page whose payload another page
already has becomes a short revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.shared import staged, whole_text
from flightdeck.sources.files import read_parquet
from flightdeck.sources.lake import new_run_folder

_DICTIONARY_FRAME, _DICTIONARY_MAGIC = 0x184D2A5D, b"\x37\xa4\x30\xec"
_SAMPLE_BYTES, _DICTIONARY_BYTES = 1 << 20, 1 << 14
_CHUNK = 1 << 16
_SLICES = 1024
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARACTERS = "".join(map(chr, range(33, 127)))


class ArchiveError(ValueError):
    """An archive is damaged or breaks the format."""


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]).encode()


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{uuid.uuid4() if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    name = (record_id or "").removesuffix(">").rpartition(":")[2]
    return int(name) if name.removeprefix("-").isdecimal() else None


def format_record(page: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's head only."""
    revisit = page["refers_to"] is not None
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["payload_bytes"]}
    block = _head("HTTP/1.1 200 OK", http) + (b"" if revisit else page["html"].encode())
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The record's page, payload and type; raises ArchiveError if a header, length or digest is wrong."""
    head, divider, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not version.startswith("WARC/1.") or not divider or missing:
        raise ArchiveError(f"no valid record header: {version[:40]!r}, missing {sorted(missing)}")
    if rest[int(fields["content-length"]) :] != b"\r\n\r\n":
        raise ArchiveError(f"{fields['warc-record-id']}: wrong Content-Length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(_fields(http)[1].get("content-length", len(payload)))
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if size != len(payload) or (digest or found) != found:
            raise ArchiveError(f"{fields['warc-record-id']}: the payload has another length or digest than stated")
        digest = found
    return {
        "page_id": _page_id(fields["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "payload": payload if kind == "response" else None,
    }


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they are too few to learn one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def write_archive(stream, records: Iterable[bytes], most_bytes: int) -> tuple[int, Iterator[bytes]]:
    """Write records until ``most_bytes`` are reached; return their number and those not written.

    The dictionary is learnt from the archive's first megabyte of records.
    """
    records, held, size = iter(records), [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= _SAMPLE_BYTES:
            break
    dictionary = _dictionary(held)
    if dictionary:
        content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        stream.write(struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count, waiting = 0, chain(held, records)
    for record in waiting:
        stream.write(compressor.compress(record))
        count += 1
        if stream.tell() >= most_bytes:
            break
    return count, waiting


def read_archive(stream) -> Iterator[dict]:
    """Parse an archive's records one frame at a time."""
    data, dictionary = stream.read(_CHUNK), None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size and (more := stream.read(_CHUNK)):
            data += more
        content, data = data[8 : 8 + size], data[8 + size :]
        if not content.startswith(_DICTIONARY_MAGIC):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(_CHUNK)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(_CHUNK)):
                raise ArchiveError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield parse_record(b"".join(parts))


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add the page whose payload each page repeats. A payload's copies meet as one row per slice."""
    html = whole_text("html")
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(html, 256).alias("same"),
        F.pmod(F.xxhash64("page_id"), F.lit(_SLICES)).alias("slice"),
    )
    heads = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("same", "slice").agg(F.min("page_id").alias("head"))
    firsts = heads.groupBy("same").agg(F.min("head").alias("original"))
    originals = heads.join(firsts, "same").select("same", "slice", "original")
    refers_to = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    return pages.join(originals, ["same", "slice"], "left").withColumn("refers_to", refers_to).select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("html")).alias("html"), "payload_bytes", F.unhex(F.sha1("html")).alias("sha1"), "refers_to"
    )


def write_archives(pages: DataFrame, least_bytes: int = 0, most_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in the shared folder.

    Returns the archives as rows (path, records). Of equal payloads of at least ``least_bytes`` bytes
    the smallest page_id is a response and the others revisit it. Null html is an empty payload; a null
    page_id is always a response; rows that repeat a response's page_id are responses too. Each task writes
    archives of its own under new names, and only those of tasks that succeeded are returned.
    """
    folder = new_run_folder(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (format_record(page, date) for batch in batches for rows in _parts(batch) for page in rows.to_pylist())
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        while (first := next(records, None)) is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as stream:
                count, records = write_archive(stream, chain([first], records), most_bytes)
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": count}])

    return staged(_with_originals(pages, least_bytes).mapInArrow(write, "path string, records long"), "archive-list")


def _parts(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Return a row per record of the archives named by the column ``path``.

    Columns: page_id, payload_bytes, payload_digest (SHA-1 in base 32), record_type, refers_to, url and
    payload, which is null for revisits, or for all if ``payloads`` is false. A damaged archive fails.
    """
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip((c.split()[0] for c in columns.split(", ")), types)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(place, compression=None) as stream:
                for record in read_archive(stream):
                    size += len(record["payload"] or b"") + 200
                    rows.append(record if payloads else record | {"payload": None})
                    if size > 64 * _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, columns)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages under root and return what the archives hold about each, without payloads."""
    archives = write_archives(read_parquet(spark, f"{root}/pages.parquet"))
    return read_archives(archives, payloads=False).drop("payload")
