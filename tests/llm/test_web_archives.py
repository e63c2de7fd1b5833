"""Archives give back every page, revisits refer to the first copy, and damage is noticed."""

import base64
import hashlib
import io

import pytest

from flightdeck.llm.web_archives import ArchiveError, format_record, read_archive, read_archives, write_archive, write_archives


def _expected(pages, least_bytes=0):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = page_id is not None and page_id > first[html or ""] and len(payload) >= least_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        target = first[html or ""] if revisit else None
        rows.append((page_id, len(payload), digest, "revisit" if revisit else "response", target, None if revisit else payload))
    return sorted(rows, key=repr)


def _found(records):
    return sorted((tuple(r)[:5] + (None if r.payload is None else bytes(r.payload),) for r in records.collect()), key=repr)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pages_come_back_whole(spark, data_root, table):
    pages = spark.read.parquet(f"{data_root}/{table}/pages.parquet").select("page_id", "url", "html")
    assert _found(read_archives(write_archives(pages))) == _expected(pages.collect())


def test_odd_pages_and_small_archives(spark):
    long = "<p>long page</p>" * 200_000
    rows = [(5, "http://a/\r\nWARC-Type: x", "same"), (2, None, "same"), (9, "http://ü/ b", "same"), (1, "u", None), (3, "u", ""), (None, "u", "same")]
    rows += [(n, f"http://h/{n}", f"<html>{n % 40}</html>\r\n\r\n" * 90) for n in range(10, 3000)] + [(-4, "u", long), (7, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS same", "'x' AS slice")
    archives = write_archives(pages, least_bytes=4, most_bytes=20_000)
    assert archives.count() > 1 and archives.agg({"records": "sum"}).first()[0] == len(rows)
    assert _found(read_archives(archives)) == _expected(rows, 4)
    none = write_archives(pages.limit(0))
    assert none.isEmpty() and read_archives(none).isEmpty()


def _archive(pages=400):
    made = []
    for n in range(pages):
        html = f"<html><title>{n}</title>{'some text ' * (n % 50)}</html>"
        page = {"page_id": n, "url": "u", "html": html, "payload_bytes": len(html), "sha1": hashlib.sha1(html.encode()).digest(), "refers_to": None}
        made.append(format_record(page, "2024-01-01T00:00:00Z"))
    out = io.BytesIO()
    write_archive(out, iter(made), 1 << 30)
    return out.getvalue(), made


def test_the_leading_frame_holds_the_dictionary():
    data, made = _archive()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    assert [r["page_id"] for r in read_archive(io.BytesIO(data))] == list(range(400))
    assert len(data) < sum(map(len, made)) / 3


def test_damage_is_noticed():
    data, made = _archive()
    with pytest.raises(ArchiveError):
        list(read_archive(io.BytesIO(data[:-9])))
    for old, new in ((b"WARC/1.1", b"GIF/1.1"), (b"some", b"same"), (b"\r\n\r\n", b"\r\n\r\n!"), (b"WARC-Date", b"WARC-Data")):
        out = io.BytesIO()
        write_archive(out, iter([made[30].replace(old, new)]), 1 << 30)
        with pytest.raises(ArchiveError):
            list(read_archive(io.BytesIO(out.getvalue())))
