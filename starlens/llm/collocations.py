"""Mine phrase collocations: two or three words that occur together more often than their parts suggest.

Texts are divided at punctuation and line ends into pieces, and pieces into words. Every word keeps a stripe: a
counter of the pairs of words that follow it, where a piece that ends sooner leaves places empty. Each task
counts the stripes of its own texts, and stripes of the same word are merged entry by entry. One merged stripe
then tells

* how often its word occurs (the sum of all entries),
* how often a pair or triple that starts with the word occurs (the sum of the entries that begin alike),
* for each pair, the most frequent triple that contains it.

Stripes are merged in sorted order, so a task holds a bounded number of entries. A word like "the" can have
more than that: the entries of such ``WIDE`` stripes are spread as single rows and added up by Spark.

Languages are counted apart; null stands for ``UNKNOWN``. Null and empty texts hold no words, repeated rows
count again, an empty table gives an empty result, and other columns are ignored. Texts are counted whole,
however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.tables import corpus_table, stored
from starlens.llm.wordarrays import LOWER, row_chunks, text_bytes
from starlens.operators.lookup import bounded_broadcast

UNKNOWN = "und"
#: Fewest occurrences of a phrase.
MIN_COUNT = 10
#: A phrase is dropped if a longer one around it has at least this share of its occurrences, in percent.
WITHIN_PCT = 50
#: Phrases reported for each language.
MOST = 2000
SCORE_UNIT = 1_000_000

#: Texts are counted in groups of about this many bytes; larger groups repeat fewer entries.
TEXT_BYTES = 8 << 20
#: Entries that a task merges at a time, and the size from which a word's stripes are added up by Spark.
BLOCK_ENTRIES = 1_000_000
WIDE = 1_000_000

#: What ends a word, and what ends a piece too.
GAP, BREAK = 1, 2
KIND = np.zeros(256, dtype=np.uint8)
KIND[[0x20, 0x09]] = GAP
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK

#: Followers are joined by a line feed, which no word contains.
STRIPE = "lang string, first string, second string, third string, counts array<long>"
PHRASE = "lang string, size int, first string, second string, third string, n long"


def count_followers(langs: pa.Array, texts: pa.Array) -> pa.Table:
    """(lang, first, second, third, n) of the texts: how often two words follow a word; none is an empty one."""
    data, offsets = text_bytes(texts)
    text, row_at = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    kind = KIND[text]
    inside = kind == 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = row_at[:-1][row_at[:-1] < len(text)]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    letters = LOWER[text[inside]]
    ends = np.append(np.flatnonzero(opens[inside]), len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    # Words of one piece have the same number of breaks and of rows before them.
    row = np.searchsorted(row_at, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), starts) + row
    code = words.indices.to_numpy() + 1
    second, third = np.zeros_like(code), np.zeros_like(code)
    second[:-1] = np.where(piece[1:] == piece[:-1], code[1:], 0)
    third[:-2] = np.where(piece[2:] == piece[:-2], code[2:], 0)
    spoken = langs.fill_null(UNKNOWN).dictionary_encode()
    counts = (
        pa.table({"lang": spoken.indices.to_numpy()[row], "first": code, "second": second, "third": third})
        .group_by(["lang", "first", "second", "third"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by([("lang", "ascending"), ("first", "ascending"), ("second", "ascending")])
    )
    names = pa.concat_arrays([pa.array([""]), words.dictionary])
    columns = {name: names.take(counts[name].combine_chunks()) for name in ("first", "second", "third")}
    lang = spoken.dictionary.take(counts["lang"].combine_chunks())
    return pa.table({"lang": lang, **columns, "n": counts["count_all"]})


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start, and the number of rows at the end."""
    changes = np.zeros(len(columns[0]), dtype=bool)
    changes[:1] = True
    for values in columns:
        changes[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changes), len(changes))


def stripes(docs: DataFrame) -> DataFrame:
    """(lang, first, second, third, counts): for each word, its followers in one part of the texts.

    ``second`` and ``third`` hold the followers line by line, in the order of ``counts``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in row_chunks(text_bytes(texts)[1], TEXT_BYTES):
                found = count_followers(batch.column("lang")[a:b], texts[a:b]).combine_chunks()
                if not len(found):
                    continue
                keys = [found[c].combine_chunks() for c in ("lang", "first")]
                at = _runs(*[k.dictionary_encode().indices.to_numpy() for k in keys])
                lists = [pa.ListArray.from_arrays(at.astype(np.int32), found[c].combine_chunks()) for c in ("second", "third", "n")]
                joined = [pc.binary_join(lists[0], "\n"), pc.binary_join(lists[1], "\n"), lists[2]]
                columns = [*(k.take(pa.array(at[:-1])) for k in keys), *joined]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "first", "second", "third", "counts"])

    return docs.select("lang", "text").mapInArrow(count, STRIPE)


def merge_stripes(rows: pa.Table) -> pa.RecordBatch:
    """(lang, size, first, second, third, n) from whole stripes, which stand together by language and word.

    The phrases of 1 to 3 words that start with each word, without pairs and triples under ``MIN_COUNT``.
    """
    keys = [rows[c].combine_chunks() for c in ("lang", "first")]
    at = _runs(*[k.dictionary_encode().indices.to_numpy() for k in keys])
    lang, first = (k.take(pa.array(at[:-1])) for k in keys)
    stripe = np.repeat(np.arange(len(lang)), np.diff(at))
    followers = [pc.list_flatten(pc.split_pattern(rows[c].combine_chunks(), "\n")) for c in ("second", "third")]
    second, third = (f.dictionary_encode() for f in followers)
    entries = pa.table({
        "stripe": np.repeat(stripe, pc.list_value_length(rows["counts"]).to_numpy()),
        "second": second.indices, "third": third.indices, "n": pc.list_flatten(rows["counts"]),
    })

    def totals(size: int) -> pa.Table:
        """Sums over the entries that agree in the first ``size`` words."""
        by = ["stripe", "second", "third"][:size]
        sums = entries.group_by(by, use_threads=False).aggregate([("n", "sum")]).rename_columns([*by, "n"])
        words = {"first": first.take(sums["stripe"]), "second": None, "third": None}
        keep = pa.array(np.ones(len(sums), dtype=bool))
        for name, known in (("second", second), ("third", third)):
            if name in by:
                words[name] = known.dictionary.take(sums[name])
                keep = pc.and_(pc.and_(keep, pc.greater_equal(sums["n"], MIN_COUNT)), pc.not_equal(words[name], ""))
            else:
                words[name] = pa.nulls(len(sums), pa.string())
        sizes = pa.array(np.full(len(sums), size, dtype=np.int32))
        return pa.table({"lang": lang.take(sums["stripe"]), "size": sizes, **words, "n": sums["n"]}).filter(keep)

    return pa.concat_tables([totals(size) for size in (1, 2, 3)])


def merged_phrases(parts: DataFrame) -> DataFrame:
    """The phrases of ``merge_stripes`` for a table of stripes; no task holds more than a block and one stripe."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("counts").flatten())
            if entries >= BLOCK_ENTRIES:
                rows = pa.Table.from_batches(held)
                last = pc.and_(pc.equal(rows["lang"], rows["lang"][-1]), pc.equal(rows["first"], rows["first"][-1]))
                whole = pc.index(last, True).as_py()
                if whole:
                    yield from merge_stripes(rows[:whole]).to_batches()
                held = rows[whole:].to_batches()
                entries = pc.sum(pc.list_value_length(rows["counts"][whole:])).as_py()
        if held:
            yield from merge_stripes(pa.Table.from_batches(held)).to_batches()

    return parts.repartition("lang", "first").sortWithinPartitions("lang", "first").mapInArrow(merge, PHRASE)


def unrolled_phrases(parts: DataFrame) -> DataFrame:
    """The same phrases from single entries, which Spark spreads over all tasks however many a word has."""
    followers = F.arrays_zip(F.split("second", "\n").alias("second"), F.split("third", "\n").alias("third"), F.col("counts").alias("n"))
    by = ["lang", "first", "second", "third"]
    return (
        parts.select("lang", "first", F.inline(followers))
        .groupingSets([by[:2], by[:3], by], *by)
        .agg(F.sum("n").alias("n"))
        .withColumn("size", F.lit(1) + F.col("second").isNotNull().cast("int") + F.col("third").isNotNull().cast("int"))
        .where((F.col("size") == 1) | (F.col("n") >= MIN_COUNT) & (F.coalesce("third", "second") != ""))
        .select("lang", "size", "first", "second", "third", "n")
    )


def phrase_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, size, n): all words, and the pairs and triples with at least ``MIN_COUNT`` occurrences."""
    parts = stored(stripes(docs), "stripes")
    entries = F.sum(F.size("counts").cast("long"))
    wide = parts.groupBy("lang", "first").agg(entries.alias("entries")).where(F.col("entries") > WIDE)
    wide = bounded_broadcast(stored(wide.select("lang", "first"), "wide-stripes"))
    phrases = merged_phrases(parts.join(wide, ["lang", "first"], "left_anti")).unionByName(
        unrolled_phrases(parts.join(wide, ["lang", "first"], "left_semi"))
    )
    return stored(phrases.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "size", "n"), "phrases")


def _words(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, most: int = MOST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best ``most`` phrases of each language.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut, ``n`` all words of the language;
    the score is a * a / (l * r) in millionths. Best scores come first, then larger counts, then phrases in order.
    """
    counted = phrase_counts(docs)
    words = counted.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    counted = counted.where(F.col("n") >= MIN_COUNT)
    around = (
        counted.where("size = 3")
        .select("lang", F.explode(F.array(_words(1, 2), _words(2, 2))).alias("phrase"), F.col("n").alias("within"))
        .groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    )
    kept = (
        counted.where("size > 1").join(around, ["lang", "phrase"], "left")
        .where(F.col("within").isNull() | (100 * F.col("within") < WITHIN_PCT * F.col("n")))
        .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .withColumns({"left": _words(F.lit(1), F.col("k")), "right": _words(F.col("k") + 1, F.lit(3))})
    )
    counted = bounded_broadcast(counted)
    for part, name in (("left", "l"), ("right", "r")):
        kept = kept.join(counted.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r"))
    product = F.lit(SCORE_UNIT).cast("decimal(38,0)") * a * a
    scored = (
        kept.withColumn("score", F.call_function("div", product, l * r))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language come first, so that no task sorts all of its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best_first)
    whole = Window.partitionBy("lang").orderBy(*best_first)
    return (
        scored.withColumn("place", F.row_number().over(part)).where(F.col("place") <= most)
        .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= most)
        .join(words, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(corpus_table(spark, tables_dir, "documents"))
