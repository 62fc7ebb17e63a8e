"""The archive: exact records back, payloads stored once, damage noticed."""

from __future__ import annotations

import base64
import hashlib

from caskflow.llm.web_archive import (
    page_headers, page_payloads, read_facts, read_records, split_records, write_archive)

#: Made-up pages: equal, empty and missing html, a long one, and a url with a line end.
PAGES = [(3, "http://a.example/\r\nX: y", "<p>é</p>", "x"), (1, None, "<p>é</p>", "x"), (2, "u", None, "x"), (5, "u", "", "x"),
         (7, "u", "long " * 50_000, "x"), (8, "u", "<P>é</p>", None)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_pages_are_read_back(spark, tmp_path):
    write_archive(page_headers(pages(spark)), page_payloads(pages(spark)), str(tmp_path / "a"))
    found = {r.page_id: r for r in read_facts(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(PAGES)
    first = {3: 1, 5: 2}
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        row = found[page_id]
        assert row.payload_bytes == len(payload) and row.intact
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == first.get(page_id)
        assert row.record_type == ("revisit" if page_id in first else "response")
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4
    records = {r.record_id: bytes(r.record) for r in read_records(spark, str(tmp_path / "a")).collect()}
    assert records[8].endswith(b"\r\n\r\n" + "<P>é</p>".encode() + b"\r\n\r\n")
    assert b"Content-Length: 9\r\n" in records[1] and b"Content-Length: 0\r\n" in records[3]


def test_short_payloads_are_all_responses(spark, tmp_path):
    write_archive(page_headers(pages(spark), 9), page_payloads(pages(spark)), str(tmp_path / "a"))
    found = {r.page_id: r.record_type for r in read_facts(spark, str(tmp_path / "a")).collect()}
    assert found == {1: "response", 2: "response", 3: "revisit", 5: "response", 7: "response", 8: "response"}


def test_records_come_back_byte_for_byte(spark, tmp_path):
    records = [("a", b"WARC/1.0\r\nOdd:  x\r\n\r\n", b"\x00\xff"), ("b", b"WARC/1.1\r\n\r\n", b"\x00\xff"), ("c", b"", b""), ("d", b"H", None)]
    frame = spark.createDataFrame(records, "record_id string, header binary, payload binary")
    write_archive(*split_records(frame), str(tmp_path / "a"))
    found = {r.record_id: (bytes(r.record), r.intact) for r in read_records(spark, str(tmp_path / "a")).collect()}
    assert found == {i: (h + (p or b"") + b"\r\n\r\n", True) for i, h, p in records}
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 2


def test_damage_is_noticed(spark, tmp_path):
    headers, payloads = split_records(spark.createDataFrame([("a", b"H", b"good")], "record_id string, header binary, payload binary"))
    write_archive(headers, payloads.selectExpr("digest", "encode('evil', 'UTF-8') AS payload"), str(tmp_path / "a"))
    assert not read_records(spark, str(tmp_path / "a")).first().intact


def test_no_pages(spark, tmp_path):
    write_archive(page_headers(pages(spark, [])), page_payloads(pages(spark, [])), str(tmp_path / "a"))
    assert read_facts(spark, str(tmp_path / "a")).count() == 0
