"""Remove passages that repeat across documents, by hashing runs of consecutive sentences.

A sentence ends after a word that closes with ``.``, ``!`` or ``?``, or at a line break. Sentences of more
than 16 words are divided into parts, which count as sentences. A part begins at the word with the smallest hash
of any 9 words in a row, so that two copies fall into the same parts wherever 9 words are the same, whatever
stands before or after. From every sentence the shortest run of two or more sentences with at least 24 words is
hashed, forwards and backwards. So a repeated passage of 49 or more words inside a long sentence is always
found, and at most 8 words stay at its start and 9 at its end. Runs are joined over the whole corpus. All occurrences of a run but the first, by document and place, count as repeated, and the
sentences they cover are removed.

Case and white space do not matter. Null texts stay null and empty ones empty. Repeated rows are documents
of their own with equal ids; the first place among them is kept in each. Documents without an id stay as they
are and are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import corpus_table
from starlens.llm.wordarrays import BASE, Words, hash_words, mix, powers_of_base, row_chunks, text_bytes

LONGEST_SENTENCE = 16
RUN_WORDS = 24
#: A part of a long sentence begins at the word with the smallest hash of any so many words in a row.
WINDOW = 9
#: Runs are compared in groups that come from about this many bytes of text each.
SHARD_BYTES = 16 << 20
ENDS = np.zeros(256, dtype=bool)
ENDS[[*b".!?"]] = True
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def sentences(text: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word of each sentence, ``rows[i]:rows[i + 1]`` for row i's sentences)."""
    total = len(words.starts)
    ends = words.starts + words.lengths
    breaks = np.concatenate([[0], np.cumsum(text == 10)])
    opens = np.zeros(total, dtype=bool)
    if total:
        opens[1:] = ENDS[text[ends[:-1] - 1]] | (breaks[words.starts[1:]] > breaks[ends[:-1]])
        opens[words.rows[:-1][np.diff(words.rows) > 0]] = True
    first = np.flatnonzero(opens)
    size = np.diff(first, append=total)
    sentence, left = np.repeat(np.arange(len(first)), size), np.repeat(size > LONGEST_SENTENCE, size)
    # How many words in a row around each word have no smaller hash; the last of equal ones counts as smallest.
    right, around = left.copy(), np.zeros(total, dtype=np.int8)
    for gap in range(1, WINDOW):
        same = sentence[:-gap] == sentence[gap:]
        left[gap:] &= same & (words.hashes[:-gap] >= words.hashes[gap:])
        right[:-gap] &= same & (words.hashes[:-gap] < words.hashes[gap:])
        left[:gap] = right[-gap:] = False
        around += left
        around += right
    smallest = around >= WINDOW - 1
    # One word over and over is cut by length only.
    smallest[:-1] &= (words.hashes[:-1] != words.hashes[1:]) | (sentence[:-1] != sentence[1:])
    first = np.flatnonzero(opens | smallest)
    place = np.arange(total) - np.repeat(first, np.diff(first, append=total))
    first = np.flatnonzero(place % LONGEST_SENTENCE == 0)
    return first, np.searchsorted(first, words.rows)


def sentence_runs(words: Words, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, first sentence, end sentence, hash) of all runs; sentences count from their row's start."""
    n = np.diff(rows)
    row = np.repeat(np.arange(len(n)), n)
    at, until = np.arange(len(first)), np.append(first, len(words.hashes))[1:]
    end = np.maximum(np.searchsorted(until, first + RUN_WORDS) + 1, at + 2)
    start = np.minimum(np.searchsorted(first, until - RUN_WORDS, side="right") - 1, at - 1)
    ahead = end <= rows[1:][row]
    back = start >= rows[:-1][row]
    back[back] &= end[start[back]] != at[back] + 1  # found forwards already
    one = np.concatenate([at[ahead], start[back]])
    other = np.concatenate([end[ahead], at[back] + 1])
    # Hash of a run: a polynomial over its words, from sums over all words up to its ends.
    powers = powers_of_base(len(words.hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[:-1], dtype=np.uint64)])
    inverse = np.full(len(powers), INVERSE_BASE)
    inverse[:1] = 1
    inverse = np.multiply.accumulate(inverse)
    a, b = first[one], until[other - 1]
    hashes = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
    of = row[one]
    return of, one - rows[of], other - rows[of], hashes


def _in_order(runs: np.ndarray, docs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, later): rows by run and place, and which of these have an earlier place of the same run."""
    order = np.lexsort((first, docs, runs))
    runs, docs, first = runs[order], docs[order], first[order]
    heads = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else order
    head = np.repeat(heads, np.diff(heads, append=len(runs)))
    return order, (docs != docs[head]) | (first != first[head])


def _lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(borders.astype(np.int32), pa.array(values))


def run_places(documents: DataFrame, shards: int) -> DataFrame:
    """(shard, later, runs, docs, first, until): hashed runs of sentences with their places, by hash.

    A run's first place among the texts hashed together goes to the shard of its hash. Its other places there are
    known to repeat it and need no comparison (``later``). So a run that half of all documents share is sent
    to its shard once per group of texts, not once per document.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for a, b in row_chunks(offsets):
                words = hash_words(data, offsets[a : b + 1])
                row, first, until, hashes = sentence_runs(words, *sentences(data[offsets[a] : offsets[b]], words))
                docs = ids[row + a]
                order, later = _in_order(hashes, docs, first)
                hashes, docs, first, until = hashes[order], docs[order], first[order], until[order]
                opens = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
                keep = later | opens  # a repeated row has the same places again
                of = np.where(later, docs.astype(np.uint64), hashes >> np.uint64(20)) % np.uint64(shards)
                key = (of.astype(np.int64) * 2 + later)[keep]
                order = np.argsort(key, kind="stable")
                keys, borders = np.unique(key[order], return_index=True)
                borders = np.append(borders, len(order))
                columns = [pa.array(keys // 2), pa.array(keys % 2 == 1)]
                columns += [_lists(x[keep][order], borders) for x in (hashes.view(np.int64), docs)]
                columns += [_lists(x[keep][order].astype(np.int32), borders) for x in (first, until)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "later", "runs", "docs", "first", "until"])

    schema = "shard long, later boolean, runs array<long>, docs array<long>, first array<int>, until array<int>"
    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(runs, schema)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): the sentence ranges of each document that repeat an earlier place of the corpus."""
    size = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0

    def repeats(group: pa.Table) -> pa.Table:
        known = group.filter(group["later"])
        group = group.filter(pc.invert(group["later"]))
        flat = lambda table, name: pc.list_flatten(table[name]).to_numpy()
        docs, first, until = (flat(group, name) for name in ("docs", "first", "until"))
        order, later = _in_order(flat(group, "runs"), docs, first)
        found = order[later]
        columns = zip((docs, first, until), ("docs", "first", "until"), strict=True)
        return pa.table([np.concatenate([own[found], flat(known, name)]) for own, name in columns], ["doc_id", "first", "until"])

    return (
        run_places(documents, max(1, -(-size // SHARD_BYTES)))
        .groupBy("shard")
        .applyInArrow(repeats, "doc_id long, first int, until int")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "until")).alias("spans"))
    )


SCHEMA = "doc_id long, text string, n_sentences int, n_removed int, removed array<string>"


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_sentences, n_removed, removed): texts without repeated passages, and what went."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets):
                part, row_at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                words = hash_words(data, offsets[a : b + 1])
                first, rows = sentences(part, words)
                starts = words.starts[first]
                spans = batch.column("spans").slice(a, b - a)
                texts, counts, removed = batch.column("text").slice(a, b - a).to_pylist(), [], []
                for i, own in enumerate(spans.to_pylist()):
                    gone = []
                    if own:
                        change = np.zeros(rows[i + 1] - rows[i] + 1, dtype=np.int64)
                        np.add.at(change, [s["first"] for s in own], 1)
                        np.add.at(change, [s["until"] for s in own], -1)
                        covered = np.cumsum(change)[:-1] > 0
                        edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                        at = np.append(starts[rows[i] : rows[i + 1]], row_at[i + 1])[edges]
                        bounds = [row_at[i], *at, row_at[i + 1]]
                        pieces = [part[x:y].tobytes().decode() for x, y in zip(bounds, bounds[1:], strict=False)]
                        texts[i], gone = "".join(pieces[::2]), pieces[1::2]
                        counts.append(int(covered.sum()))
                    else:
                        counts.append(0)
                    removed.append(gone)
                columns = [
                    batch.column("doc_id").slice(a, b - a),
                    pa.array(texts, pa.string()),
                    pa.array(np.diff(rows), pa.int32()),
                    pa.array(counts, pa.int32()),
                    pa.array(removed, pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_sentences", "n_removed", "removed"])

    return documents.select("doc_id", "text").join(repeated_runs(documents), "doc_id", "left").mapInArrow(cut, SCHEMA)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat an earlier document or place."""
    return remove_repeats(corpus_table(spark, tables_dir, "documents"))
