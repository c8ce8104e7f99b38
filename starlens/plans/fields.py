"""Which fields semi-structured text holds, with their types and value ranges, without a declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = """field string, value_type string, row_count long,
             min_number double, max_number double, min_text string, max_text string"""
KINDS = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}
MISSING, INVALID = "missing", "invalid"


def _once(pairs: list[tuple[str, object]]) -> dict:
    """An object's fields; an object that repeats a name has no single meaning."""
    fields = dict(pairs)
    if len(fields) < len(pairs):
        raise ValueError("a name occurs twice")
    return fields


def _no_constant(name: str) -> float:
    raise ValueError(f"{name} is not JSON")


_parse = json.JSONDecoder(object_pairs_hook=_once, parse_int=float, parse_constant=_no_constant).decode


def fields_of(text: str | None) -> dict[tuple[str | None, str], list]:
    """(field, value type) -> values, for all fields of one text; nested fields are named by their path."""
    if text is None:
        return {(None, MISSING): []}
    try:
        top = _parse(text)
    except (ValueError, RecursionError):
        top = None
    if not isinstance(top, dict):
        return {(None, INVALID): []}
    found, inside = {}, [("", top)]
    while inside:
        path, fields = inside.pop()
        for name, value in fields.items():
            found.setdefault((path + name, KINDS[type(value)]), []).append(value)
            if isinstance(value, dict):
                inside.append((f"{path}{name}.", value))
    return found


def _range(values: list, kind: str) -> list:
    """Smallest and largest number, and smallest and largest text, of which one pair is null or both are."""
    if kind == "number":
        return [min(values), max(values), None, None]
    if kind == "string":
        texts = [v.encode("utf-8", "replace").decode() for v in (min(values), max(values))]
        return [None, None, *texts]
    return [None] * 4


def field_profile(rows: DataFrame, column: str) -> DataFrame:
    """Fields found in the JSON objects of ``column``: rows that hold them, by value type, and their value ranges.

    Two rows without a field count the texts that are null ("missing") or no JSON object ("invalid"). Each batch
    of rows is reduced to one entry per field and type before anything is shuffled.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries: dict[tuple, list] = {}
            for text in batch.column(0).to_pylist():
                for (field, kind), values in fields_of(text).items():
                    entry = entries.setdefault((field, kind), [0, []])
                    entry[0] += 1
                    if kind in ("number", "string"):
                        entry[1] = [min(entry[1] + values), max(entry[1] + values)]
            found = [[field, kind, n, *_range(values, kind)] for (field, kind), (n, values) in entries.items()]
            names = ["field", "value_type", "row_count", "min_number", "max_number", "min_text", "max_text"]
            types = [pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.string(), pa.string()]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return (
        rows.select(F.col(column).cast("string"))
        .mapInArrow(profile, PROFILE)
        .groupBy("field", "value_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_number").alias("min_number"), F.max("max_number").alias("max_number"),
            F.min("min_text").alias("min_text"), F.max("max_text").alias("max_text"),
        )
    )
