"""WARC archives: exact round trips."""

import base64
import hashlib

import pytest

from goldleaf.llm import archives
from goldleaf.llm.archives import read_archives, write_archives

PAGES = [
    (3, "http://a.example/x", "same"),
    (1, "http://a.example/\r\nInjected: yes", "same"),
    (2, None, "same"),
    (4, "http://b.example", None),
    (5, "http://b.example", ""),
    (6, "http://c.example", "WARC/1.1\r\n\r\nñ" * 5000),
    (7, "http://d.example", "own\r\n\r\n"),
]


@pytest.mark.parametrize("least,common", [(0, 400_000), (5, 400_000), (0, 1)])
def test_pages_come_back(spark, tmp_path, monkeypatch, least, common):
    monkeypatch.setattr(archives, "COMMON", common)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, digest string").repartition(2)
    written = write_archives(pages, str(tmp_path / "warc"), least, archive_bytes=20_000)
    assert sum(r.records for r in written.collect()) == len(PAGES)
    rows = read_archives(written, str(tmp_path / "warc"), chunk_bytes=1000).collect()
    records = {}
    for row in sorted(rows, key=lambda r: (r.record_id, r.chunk)):
        records.setdefault(int(row.record_id.split(":")[-1]), []).append(row)
    assert set(records) == {p[0] for p in PAGES} and max(len(r) for r in records.values()) > 50
    for key, _, html in PAGES:
        payload, chunks = (html or "").encode(), records[key]
        first = min(p[0] for p in PAGES if (p[2] or "") == (html or ""))
        original = first if first != key and len(payload) >= least else None
        assert chunks[-1].last and not any(c.last for c in chunks[:-1])
        assert chunks[-1].digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert chunks[-1].payload_bytes == len(payload)
        assert chunks[-1].record_type == ("response" if original is None else "revisit")
        assert chunks[-1].refers_to == (None if original is None else f"urn:page:{original}")
        assert b"".join(c.data for c in chunks) == (payload if original is None else b"")


def test_no_pages(spark, tmp_path):
    written = write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path))
    assert written.isEmpty() and read_archives(written, str(tmp_path)).isEmpty()


def test_repeated_ids_are_records_of_their_own(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "x"), (2, None, "x"), (1, None, "x"), (None, None, "x")], "page_id bigint, url string, html string")
    rows = read_archives(write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    assert sorted((r.record_id, r.record_type) for r in rows) == [
        ("urn:page:1", "response"), ("urn:page:1", "response"), ("urn:page:2", "revisit"), ("urn:page:None", "revisit")
    ]
