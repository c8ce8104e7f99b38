"""Archived pages come back byte by byte; made-up pages stand in for crawled ones."""

import gzip
import hashlib
import io

import pytest

from starlens.llm.web_archives import (
    archive_pages, normalise_archives, page_of, read_records, split_members, write_archives,
)
from starlens.storage import fresh_dir

PAGE = "page_id long, url string, html string"
LONG = "<p>Zwölf Boxkämpfer\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 3


def records_of(spark, rows):
    written, archives = fresh_dir(spark, "test"), fresh_dir(spark, "test")
    pages = spark.createDataFrame(rows, PAGE).selectExpr("*", "'x' as digest", "1 as copies").repartition(3)
    write_archives(pages, written)
    assert normalise_archives(spark, written, archives) == len(rows)
    return read_records(spark, archives).withColumns({"page": page_of("record_id"), "first": page_of("refers_to")})


def test_round_trip_with_revisits(spark):
    rows = [
        (7, "http://a.test/\r\nX-Injected: yes", LONG), (3, None, LONG), (9, "http://a.test/9", LONG),
        (1, "u", "short"), (2, "u", "short"), (4, "u", None), (5, "u", ""), (6, "u", "é" * 3_000_000),
        (3, "again", LONG), (8, "u", "x" * 99), (10, "u", "x" * 99), (11, "u", "é" * 50), (12, "u", "é" * 50),
    ]
    found = sorted((int(r.page), r.record_type, r.first, r.payload_length, r.payload_digest, bytes(r.payload))
                   for r in records_of(spark, rows).collect())
    first = {7: "3", 9: "3", 12: "11"}
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        kind = "revisit" if page in first else "response"
        digest = "sha256:" + hashlib.sha256(data).hexdigest()
        expected.append((page, kind, first.get(page), len(data), digest, b"" if page in first else data))
    assert found == sorted(expected, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_tables_and_nulls(spark, rows):
    found = records_of(spark, rows).collect()
    assert [(r.record_type, r.record_id, r.target_uri, bytes(r.payload)) for r in found] == [
        ("response", None, None, b"") for _ in rows
    ]


def test_every_member_opens_alone_and_damage_is_told():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    target = io.BytesIO()
    places = list(split_members(io.BytesIO(gzip.compress(record * 2) + gzip.compress(record)), target))
    assert len(places) == 3
    for place in places:
        end = place["offset"] + place["length"]
        assert gzip.decompress(target.getvalue()[place["offset"] : end]) == record
    assert target.tell() == end
    for damaged in (record[:-8], b"x" + record):
        with pytest.raises(ValueError):
            list(split_members(io.BytesIO(gzip.compress(damaged)), io.BytesIO()))


def test_archived_table(spark):
    from tests.conftest import tables

    pages = spark.read.parquet(f"{tables('odd')}/pages.parquet").collect()
    found = {r.page_id: r for r in archive_pages(spark, tables("odd")).collect()}
    assert len(found) == len(pages)
    for page in pages:
        data = (page.html or "").encode()
        assert found[page.page_id].payload_bytes == len(data)
        assert found[page.page_id].payload_digest == hashlib.sha256(data).hexdigest()
