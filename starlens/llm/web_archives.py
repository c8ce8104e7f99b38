"""Archive web pages as WARC files with one gzip member per record and an offset index beside each file.

Spark compresses a file that it writes as one gzip stream, and so do many crawlers' tools. Such an archive must
be inflated from its start to reach any record. ``normalise_archives`` inflates each file once, as a stream,
rewrites every record as a gzip member of its own, and writes a sidecar index with the place of every member.
``read_records`` then reads any range of records, so a large archive is shared out among many tasks.

A record that repeats an earlier payload of at least ``MIN_REVISIT_BYTES`` is a revisit: it keeps the HTTP
headers and the digest, and refers to the page with that payload and the smallest ``page_id``.

Null texts are archived as empty ones, and null urls and ids as missing headers. Rows that repeat the page
referred to are responses like it. Empty tables give archives without records; other columns are ignored.
Pages may have any length up to Spark's limit of 2 GB a row: records are copied in pieces, and only reading
holds whole ones. Damaged archives raise an error that names the file.

Tasks open archives through ``pyarrow.fs``, so the folders must be in a store that it knows: a shared file
system, HDFS, S3, Azure or Google Cloud Storage.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starlens.llm.tables import corpus_table, stored
from starlens.operators.lookup import bounded_broadcast
from starlens.storage import fresh_dir

#: Shorter payloads are always archived whole: a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record ids are tag URIs (RFC 4151) that end in the page's id.
PAGE_TAG = "tag:starlens,2025:page/"
LINE_END = "\r\n"
RECORD_END = LINE_END * 2

ARCHIVE, INDEX = ".warc.gz", ".index.json"
PIECE_BYTES = 1 << 20
#: Compressed bytes of archives that one task reads.
SPLIT_BYTES = 16 << 20
#: Records are handed to Spark in batches of about this many bytes.
BATCH_BYTES = 8 << 20
INDEX_ROW = "offset long, length long, record_type string, record_id string"
RECORD = """archive string, offset long, record_type string, record_id string, refers_to string, target_uri string,
            payload_digest string, payload_length long, payload binary"""


# --- writing ------------------------------------------------------------------------------------


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks would end the line early and are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(LINE_END)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{PAGE_TAG}"), F.url_encode(page_id.cast("string")), F.lit(">"))


def page_of(record_id: str) -> Column:
    """The page id, as text, in a column of record ids."""
    return F.url_decode(F.regexp_extract(record_id, f"^<{re.escape(PAGE_TAG)}(.*)>$", 1))


def with_first_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, first_page): the page with the same payload that each page revisits, if any.

    Digests are counted before anything is shuffled. Only payloads that repeat are looked up; while these are
    few, the pages stay where they are.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (
        pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first_page")
    )
    found = pages.join(bounded_broadcast(stored(repeated, "repeated-payloads")), "digest", "left")
    return found.withColumn("first_page", F.nullif("first_page", "page_id"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record for each page (page_id, url, html); every file is a single gzip stream."""
    revisits = F.col("first_page").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}"),
        _header("Content-Length", F.octet_length("payload").cast("string")),
        F.lit(LINE_END),
    )
    block = F.concat(http, F.when(revisits, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE_END}"),
        _header("WARC-Type", F.when(revisits, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Profile", F.when(revisits, F.lit(SAME_PAYLOAD))),
        _header("WARC-Refers-To", _record_id(F.col("first_page"))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(LINE_END),
        "block",
    )
    records = with_first_pages(pages).withColumn("block", block).select(record.alias("record"))
    records.write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


# --- one member per record ------------------------------------------------------------------------


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path in it."""
    path = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


def _read_headers(lines: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header lines up to the empty one, as they are and as fields by lower-cased name."""
    head, fields = [], {}
    for line in iter(lines.readline, b""):
        head.append(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(head), fields


def split_members(source: BinaryIO, target: BinaryIO) -> Iterator[dict]:
    """Copy the records of a gzip-compressed archive to ``target`` as one member each; yields their index rows."""
    with gzip.GzipFile(fileobj=source) as whole:
        while version := whole.readline():
            if not version.strip():  # the empty lines that end a record
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not start where the one before it ends")
            head, fields = _read_headers(whole)
            offset, left = target.tell(), int(fields["content-length"])
            with gzip.GzipFile(filename="", mode="wb", fileobj=target, mtime=0) as member:
                member.write(version + head)
                while left:
                    piece = whole.read(min(left, PIECE_BYTES))
                    if not piece:
                        raise ValueError("the archive ends inside a record")
                    member.write(piece)
                    left -= len(piece)
                member.write(RECORD_END.encode())
            yield {
                "offset": offset, "length": target.tell() - offset,
                "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            }


def _normalise(path: str, folder: str) -> int:
    """Rewrite one archive into ``folder``; returns the number of its records.

    Both files are written under a name of this attempt and then moved, the index last. So an index always
    has a whole archive, and a repeated task puts equal files in their place.
    """
    name = path.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".txt").removesuffix(".warc")
    store, old = _store(path)
    new_store, new = _store(f"{folder}/{name}")
    draft, count = f"{new}.{uuid.uuid4().hex}", 0
    with store.open_input_stream(old, compression=None) as source, new_store.open_output_stream(draft + INDEX) as index:
        with new_store.open_output_stream(draft + ARCHIVE, compression=None) as target:
            try:
                for row in split_members(source, target):
                    index.write(json.dumps(row).encode() + b"\n")
                    count += 1
            except (ValueError, KeyError, EOFError, OSError) as fault:
                raise ValueError(f"{path} is damaged: {fault}") from fault
    for ending in (ARCHIVE, INDEX):
        new_store.move(draft + ending, new + ending)
    return count


def normalise_archives(spark: SparkSession, folder: str, target: str) -> int:
    """Rewrite all gzip-compressed archives of ``folder`` into ``target``; returns the number of records.

    Each archive is one task's stream, since gzip can't be entered halfway; memory holds a piece of it.
    """
    store, path = _store(target)
    store.create_dir(path)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_normalise(path, target) for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_pydict({"n_records": pa.array(counts, pa.int64())})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    counts = archives.select("path").mapInArrow(rewrite, "n_records long")
    return counts.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]


# --- reading --------------------------------------------------------------------------------------


def parse_record(member: bytes) -> dict:
    """The fields of ``RECORD`` that a record itself holds; the payload is what follows the HTTP headers."""
    lines = io.BytesIO(gzip.decompress(member))
    lines.readline()
    _, fields = _read_headers(lines)
    block = io.BytesIO(lines.read(int(fields["content-length"])))
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        block.readline()
        _, http = _read_headers(block)
    payload = block.read()
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_length": int(http.get("content-length", len(payload))), "payload": payload,
    }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of normalised archives, read by way of their indexes.

    ``payload_digest`` and ``payload_length`` are those that the record states; a revisit's payload is empty.
    Tasks share out stretches of about ``SPLIT_BYTES``, of one archive or several.
    """
    schema = T.StructType.fromDDL(RECORD)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source, rows, held = None, None, [], 0
        for batch in batches:
            for place in batch.to_pylist():
                if place["archive"] != opened:
                    store, path = _store(place["archive"])
                    opened, source = place["archive"], store.open_input_file(path)
                member = source.read_at(place["length"], place["offset"])
                rows.append({"archive": opened, "offset": place["offset"], **parse_record(member)})
                held += len(rows[-1]["payload"])
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    index = (
        spark.read.schema(INDEX_ROW).option("pathGlobFilter", f"*{INDEX}").json(folder)
        .select(F.regexp_replace("_metadata.file_path", f"{re.escape(INDEX)}$", ARCHIVE).alias("archive"), "offset", "length")
    )
    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(-(-size // SPLIT_BYTES), spark.sparkContext.defaultParallelism)
    stretch = F.floor(F.col("offset") / min(SPLIT_BYTES, size // tasks + 1))
    return (
        index.repartition(tasks, "archive", stretch)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(fetch, schema)
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the table ``pages`` and list what the archives hold of every page.

    Sizes and digests are those of the payloads read back, or, for revisits, those that the records state.
    """
    written, archives = fresh_dir(spark, "web-archives"), fresh_dir(spark, "web-archives")
    write_archives(corpus_table(spark, tables_dir, "pages"), written)
    normalise_archives(spark, written, archives)
    whole = F.col("record_type") == "response"
    stated = F.regexp_replace("payload_digest", "^sha256:", "")
    return read_records(spark, archives).select(
        page_of("record_id").cast("long").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(stated).alias("payload_digest"),
        "record_type",
        page_of("refers_to").cast("long").alias("refers_to"),
        "archive",
        "offset",
    )
