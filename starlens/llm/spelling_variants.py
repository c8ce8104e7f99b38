"""Group spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

Every word gets a terminator and is written in all its rotations (a permuterm index). A rotation that ends in
the edited letter starts with everything else, in an order that tells the edited place. So words that differ
by one replaced letter share that beginning, and the word that lacks the letter is that beginning. Sorted by
it, neighbours stand together, and each run of rows is scanned once. A run holds at most one word for each
letter of the alphabet and one without it, however common the words are, so no task gets a large group. Pairs
are not written out: each word takes the number of its neighbours and the most frequent one from its runs.

A letter taken out of a stretch of equal letters leaves the same word wherever it stood; only the first of them
counts, so that no neighbour counts twice.

The most frequent neighbour of a word is its ``form`` if it occurs at least ``RATIO`` times as often. Following
forms leads to the word's ``root``. Null texts hold no words, repeated rows count again, an empty table gives
an empty result, and other columns are ignored. Texts are scanned whole, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.tables import stored

#: Letters that form words: A to Z in either case, and U+00C0 to U+00FF.
LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends a word in its rotations; no letter.
END = "$"
MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as often as a word its form must occur.
RATIO = 10


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every run of at least ``min_length`` letters in the texts, with A to Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


def word_counts(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): distinct words of at least ``min_length`` letters that occur at least ``min_count`` times."""
    return (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def rotations(words: DataFrame) -> DataFrame:
    """(shared, edited, meets_shorter, word, n): for each word, the rotations that its neighbours can share.

    If ``edited``, a rotation's last letter is left out of ``shared``; ``meets_shorter`` marks those where this
    letter is the first of a stretch of equal ones. The other rotations are whole and meet longer neighbours.
    """
    return words.selectExpr("word", "n", f"""inline(concat(
        transform(sequence(1, length(word)), i -> struct(
            concat(substring(word, i + 1), '{END}', left(word, i - 1)) as shared,
            true as edited,
            i = 1 or substring(word, i, 1) != substring(word, i - 1, 1) as meets_shorter)),
        transform(sequence(0, length(word)), i -> struct(
            concat(substring(word, i + 1), '{END}', left(word, i)) as shared,
            false as edited,
            false as meets_shorter))))""")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best_n, best): how many neighbours each word has, and the most frequent one."""
    same = Window.partitionBy("shared")
    in_order = same.orderBy(F.desc("edited"), F.desc("n"), "word")
    edited = F.col("edited")
    entry = F.struct((-F.col("n")).alias("minus_n"), F.col("word").alias("word"))

    def among(rows: Column) -> tuple[Column, Column]:
        return F.count(F.when(rows, 1)).over(same), F.min(F.when(rows, entry)).over(same)

    n_edited, first = among(edited)
    n_longer, best_longer = among(F.col("meets_shorter"))
    _, shorter = among(~edited)
    # The first of the words with a replaced letter has the one after it as its best neighbour.
    second = F.when(F.lead(edited).over(in_order), F.lead(entry).over(in_order))
    replaced = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    # The ordered window comes first, so that one sort serves all.
    found = rotations(words).withColumn("second", second).withColumns({
        "n_edited": n_edited, "first": first, "n_longer": n_longer, "best_longer": best_longer, "shorter": shorter,
    })
    has_shorter = F.col("meets_shorter") & F.col("shorter").isNotNull()
    n_near = F.when(edited, F.col("n_edited") - 1 + has_shorter.cast("int")).otherwise(F.col("n_longer"))
    best = F.when(edited, F.least(replaced, F.when(has_shorter, F.col("shorter")))).otherwise(F.col("best_longer"))
    near = (
        found.select("word", n_near.alias("n_near"), best.alias("best"))
        .where(F.col("n_near") > 0)
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", (-F.col("best.minus_n")).alias("best_n"), F.col("best.word").alias("best"))
    )
    return words.join(near, "word", "left").fillna(0, ["n_near"])


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for the rows (word, form): where following forms from the word ends.

    Each pass doubles the steps taken, and forms get ``RATIO`` times as frequent with every step, so a few
    passes are enough.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(onward, "root", "left").select("word", "root", "further"), "word-roots")
        if reached.where(F.col("further").isNotNull()).isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the distinct words of the rows (doc_id, word)."""
    near = neighbours(stored(word_counts(occurrences), "word-counts"))
    is_form = F.col("best_n") >= ratio * F.col("n")
    words = stored(
        near.select(
            "word", "n", "n_near",
            F.when(is_form, F.col("best")).alias("form"),
            F.when(is_form, F.col("best_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = with_roots(words.where(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of the documents."""
    return spelling_variants(word_occurrences(docs))
