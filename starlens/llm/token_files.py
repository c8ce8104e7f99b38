"""Count the tokens of every document in flat, unindexed token files.

A token file is nothing but token ids of a fixed width, document after document, with a separator id after
each. Files are read in splits, by any number of tasks per file and from any store that Spark reads. Every
split is searched for separators block by block, and a prefix scan over the blocks' results stitches the
documents that reach across block borders and numbers them. Memory holds a few blocks at a time, so files may
have any size.

Spark's text reader does the splitting: it ends a row at every occurrence of one byte that the separator does
not contain, so no separator is ever cut in two. Where a row starts in its file follows from the lengths of
the rows before it, so separators are searched at every byte and those between two tokens are dropped later.
Only a stretch of 2 GB without that byte would not fit into a row.

Empty files have no documents. Two separators in a row enclose an empty document. Tokens after the last
separator are a document too. Bytes at a file's end that do not fill a token are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
#: The text reader drops these bytes at the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
FOUND = "path string, size long, split long, block long, n_bytes long, found array<long>"


def _row_end(separator: bytes) -> bytes:
    """A byte to end rows at: a line feed, or the next one that is no part of the separator."""
    return next(bytes([b]) for b in range(10, 128) if b not in separator)


def separator_blocks(rows: DataFrame, separator: bytes, block_bytes: int) -> DataFrame:
    """(path, size, split, block, n_bytes, found): separators in blocks of the rows (path, size, split, data).

    ``found`` counts bytes from the block's start and holds every occurrence, also across tokens.
    """
    end = _row_end(separator)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last = 0, None
        for batch in batches:
            path, split = batch.column("path"), batch.column("split").to_numpy()
            lengths = pc.binary_length(batch.column("data")).to_numpy().astype(np.int64) + 1
            part = (np.cumsum(lengths) - lengths) // block_bytes
            new_path = np.append(True, pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False))
            borders = np.flatnonzero(new_path | (np.diff(split, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            data = batch.column("data").to_pylist()
            blocks, sizes, found = [], [], []
            for a, b in zip(borders, [*borders[1:], len(data)], strict=True):
                # Byte order marks count only if the reader dropped them; their places are below 0 otherwise.
                mark = BYTE_ORDER_MARK if split[a] == 0 and (path[a].as_py(), 0) != last else b""
                last = path[a].as_py(), split[a]
                text = np.frombuffer(mark + end.join(data[a:b]) + end, np.uint8)
                hit = np.ones(max(len(text) - len(separator) + 1, 0), dtype=bool)
                for i, byte in enumerate(separator):
                    hit &= text[i : i + len(hit)] == byte
                found.append(np.flatnonzero(hit) - len(mark))
                sizes.append(len(text) - len(mark))
                blocks.append(block)
                block += 1
            firsts = batch.take(pa.array(borders))
            columns = [*(firsts.column(c) for c in ("path", "size", "split")), pa.array(blocks, pa.int64())]
            columns += [pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "size", "split", "block", "n_bytes", "found"])

    return rows.select("path", "size", "split", "data").mapInArrow(search, FOUND)


def token_counts(
    spark: SparkSession, folder: str, separator: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(path, document, start, n_tokens) of every document in the token files of ``folder``, nested ones too."""
    wanted = separator.to_bytes(token_bytes, "little")
    rows = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "[!._]*")
        .option("lineSep", _row_end(wanted).decode())
        .schema("value string")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").cast("binary").alias("data"),
        )
    )
    file = Window.partitionBy("path")
    in_order = file.orderBy("split", "block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # The reader left out a byte order mark if the rows are shorter than the file.
    dropped = F.when(F.sum("n_bytes").over(file) < F.col("size"), len(BYTE_ORDER_MARK)).otherwise(0)
    at = F.coalesce(F.sum("n_bytes").over(before), F.lit(0)) + dropped
    tokens = F.floor(F.col("size") / token_bytes)
    places = F.transform(
        F.filter(
            F.transform("found", lambda place: place + F.col("at")),
            lambda place: (place >= 0) & (place % token_bytes == 0),
        ),
        lambda place: F.floor(place / token_bytes),
    )
    # A file that goes on after its last separator has one more document, up to its end.
    goes_on = F.col("is_last") & (F.coalesce(F.greatest("end_before", F.try_element_at("ends", F.lit(-1))), F.lit(-1)) < tokens - 1)
    end_before = F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1).cast("long"))
    return (
        separator_blocks(rows, wanted, block_bytes)
        .withColumns({"at": at, "is_last": F.lead("block").over(in_order).isNull()})
        .withColumn("ends", places)
        .withColumns({"documents_before": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)), "end_before": end_before})
        .withColumn("ends", F.when(goes_on, F.concat("ends", F.array(tokens))).otherwise(F.col("ends")))
        .where(F.size("ends") > 0)
        .withColumn("starts", F.transform(F.concat(F.array("end_before"), "ends"), lambda end: end + 1))
        .select("path", "documents_before", "starts", F.posexplode("ends").alias("i", "end"))
        .select(
            "path",
            (F.col("documents_before") + F.col("i")).alias("document"),
            F.get("starts", F.col("i")).alias("start"),
            (F.col("end") - F.get("starts", F.col("i"))).alias("n_tokens"),
        )
    )
