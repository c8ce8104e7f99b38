"""Mix sources to target weights, dealt out to shards by a multivariate-hypergeometric splitting tree.

Every source is one stream of words: its documents in a seeded random order, repeated as often as its
target asks for. The stream is cut into blocks of equal length, so a source's quota is an exact number of
blocks. A binary tree over the output shards splits the vector of quotas: at each node the blocks that go
left are drawn without replacement, source by source, from what is left (a multivariate hypergeometric
draw), until each leaf knows how many blocks of every source its shard gets. Shards then take disjoint runs
of each source's shuffled blocks and order them by a local random key.

All steps are DataFrame operations, and only sums per source or per slice of a source are ever gathered.

Null and empty texts have size 0 and are never drawn. A null source is a source of its own, ordered last.
Repeated rows are documents of their own. An empty table gives an empty mix. Reruns give equal results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.tables import corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
#: Documents per slice of a source; positions inside a slice are numbered in one task.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Words of ``text``, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """(source, source_size, target): words per source, and how many the mix should take.

    Targets share ``total_share`` of all words by weight. None exceeds ``most_repeats`` times its source;
    what is cut off there is shared by weight among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), pick.cast("int")))
    most = F.col("source_size") * most_repeats
    # Sources reach their ceiling in the order of ceiling per weight. The first that stays below it with
    # what the capped ones leave over fixes the words per unit of weight for itself and all that follow.
    capped_first = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = (
        capped_first.rowsBetween(Window.unboundedPreceding, -1),
        capped_first.rowsBetween(0, Window.unboundedFollowing),
    )
    everything = Window.partitionBy(F.lit(0))
    rate = (
        F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    rated = weighed.withColumn("rate", rate)
    fixed = F.max(F.when(F.col("rate") * F.col("weight") <= most, F.col("rate"))).over(everything)
    return rated.withColumn("fixed", fixed).select(
        "source",
        "source_size",
        F.least(most, F.coalesce(F.col("fixed") * F.col("weight"), most)).alias("target"),
    )


def hypergeometric(total: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for how many of ``drawn`` items out of ``total`` are among the ``marked`` ones.

    Inverts the distribution at ``uniform``, a number in (0, 1). Counts within ten standard deviations are
    weighed, each on its own while the deviation is below 128 and in steps of a 64th of it beyond that.
    Factorials follow Stirling's series. ``transform(array(value), name -> ...)`` names a value.
    """
    mean = f"1D * {drawn} * {marked} / greatest({total}, 1)"
    variance = f"{mean} * (1 - {marked} / greatest({total}, 1)) * ({total} - {drawn}) / greatest({total} - 1, 1)"
    return f"""
    transform(transform(transform(transform(
        array(named_struct('mean', {mean}, 'spread', sqrt({variance}))),
        s -> named_struct(
            'low', greatest(0L, {drawn} + {marked} - {total}, floor(s.mean - 10 * s.spread - 1)),
            'high', least({marked}, {drawn}, ceil(s.mean + 10 * s.spread + 1)),
            'step', greatest(1L, floor(s.spread / 64)))),
        s -> transform(sequence(s.low, s.high, s.step), x -> named_struct('x', x, 'log', -aggregate(
            array(x, {marked} - x, {drawn} - x, {total} - {marked} - {drawn} + x), 0D,
            (sum, n) -> sum + if(n > 0, n * ln(n) - n + ln(n * 2 * pi()) / 2 + 1 / (12 * n) - 1 / (360 * pow(n, 3)), 0D)
        )))),
        points -> transform(array(array_max(points.log)),
            top -> transform(points, s -> named_struct('x', s.x, 'w', exp(s.log - top))))[0]),
        points -> aggregate(points,
            named_struct('left', {uniform} * aggregate(points.w, 0D, (sum, w) -> sum + w), 'x', points[0].x),
            (a, s) -> named_struct('left', a.left - s.w, 'x', if(a.left > 0, s.x, a.x)),
            a -> a.x))[0]"""


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """(source, shard, blocks): the quotas (source, blocks) dealt out to ``shards`` shards.

    The blocks of a source add up to its quota, and every shard gets an equal share of all blocks, up to
    one block per level of the tree.
    """
    uniform = f"(shiftrightunsigned(xxhash64({seed}, first, width, quota.source), 11) + 0.5D) / {float(1 << 53)}D"
    drawn = hypergeometric("state.total", "quota.blocks", "state.drawn", uniform)
    left = f"""aggregate(q,
        named_struct('total', total, 'drawn', bigint(round(total * half / width)),
                     'left', cast(array() AS array<struct<source: string, blocks: bigint>>)),
        (state, quota) -> transform(array({drawn}), n -> named_struct(
            'total', state.total - quota.blocks, 'drawn', state.drawn - n,
            'left', concat(state.left, array(named_struct('source', quota.source, 'blocks', n)))))[0],
        state -> state.left)"""
    right = "zip_with(q, left, (s, t) -> named_struct('source', s.source, 'blocks', s.blocks - t.blocks))"
    level = quotas.selectExpr("named_struct('last', source IS NULL, 'source', source, 'blocks', blocks) AS s").selectExpr(
        "0 AS first",
        f"{shards} AS width",
        "transform(array_sort(collect_list(s)), s -> named_struct('source', s.source, 'blocks', s.blocks)) AS q",
    )
    widest = shards
    while widest > 1:
        level = (
            level.selectExpr("*", "int(ceil(width / 2)) AS half", "aggregate(q.blocks, 0L, (sum, n) -> sum + n) AS total")
            .selectExpr("*", f"{left} AS left")
            .selectExpr(
                "inline(array(named_struct('first', first, 'width', half, 'q', left),"
                f" named_struct('first', first + half, 'width', width - half, 'q', {right})))"
            )
            .where("width > 0")
        )
        widest = (widest + 1) // 2
    return level.selectExpr("first AS shard", "inline(q)").select("source", "shard", "blocks")


def stream_positions(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """``sizes`` with ``at``: the words of the source that come before the document in its random order.

    Positions are sums in two steps, over slices of a source and then inside each slice, so that a source
    holding most documents is numbered by many tasks.
    """
    slices = max(1, -(-sizes.count() // SLICE_ROWS))
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sizes.withColumn("order", order).withColumn("slice", F.pmod(F.shiftright("order", 32), F.lit(slices)))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("source", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select("source", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_at"))
        .withColumnsRenamed({"source": "of", "slice": "part"})
    )
    inside = (
        Window.partitionBy("source", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dealt.withColumn("in_slice", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
        .withColumn("at", F.col("slice_at") + F.col("in_slice"))
        .drop("order", "slice", "of", "part", "slice_at", "in_slice")
    )


def draw_mix(sizes: DataFrame, targets: DataFrame, shards: int = 16, block_words: int = 1024, seed: int = 0) -> DataFrame:
    """One row per document of ``sizes`` (doc_id, source, size) with its share of the mix.

    Adds ``source_size``, ``target`` and ``pieces``: an array of (shard, place, pass, first_word, n_words),
    the runs of words that the mix takes from the document. ``place`` orders the pieces inside a shard.
    The last block of a source may be short, so that a source gives its target to the word.
    """
    words = F.round("target").cast("long")
    quotas = targets.select("source", F.ceil(words / block_words).cast("long").alias("blocks"))
    up_to = Window.partitionBy("source").orderBy("shard")
    ends = (
        split_quotas(quotas, shards, seed)
        .withColumn("end", F.sum("blocks").over(up_to))
        .groupBy("source")
        .agg(F.sort_array(F.collect_list("end")).alias("ends"))
    )
    plan = (
        targets.withColumn("words", words)
        .join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("source")
    )
    placed = stream_positions(sizes, seed).join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def pass_runs(n: Column) -> Column:
        """The document's runs of words in the n-th pass over its source, one per block."""
        start = n * F.col("source_size") + F.col("at")
        end = F.least(start + F.col("size"), F.col("words"))
        blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
        return F.when(
            end > start,
            F.transform(
                blocks,
                lambda b: F.struct(
                    F.size(F.filter("ends", lambda e: e <= b)).alias("shard"),
                    F.xxhash64(F.lit(seed), F.col("source"), b).alias("place"),
                    n.alias("pass"),
                    (F.greatest(start, b * block_words) - start).alias("first_word"),
                    (F.least(end, (b + 1) * block_words) - F.greatest(start, b * block_words)).alias("n_words"),
                ),
            ),
        ).otherwise(F.array().cast(_PIECES))

    last_pass = F.floor(F.greatest(F.col("words") - 1, F.lit(0)) / F.greatest("source_size", F.lit(1)))
    pieces = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), last_pass), pass_runs))
    return placed.withColumn("pieces", pieces).drop("at", "words", "ends")


_PIECES = "array<struct<shard:int,place:bigint,pass:bigint,first_word:bigint,n_words:bigint>>"


def taken_words(pieces: Column) -> Column:
    """Words that the mix takes from a document, repeats counted."""
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda n, p: n + p["n_words"])


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size) of every document, stored once so that texts are read once."""
    return stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    sizes = document_sizes(corpus_table(spark, tables_dir, "documents"))
    return draw_mix(sizes, source_targets(sizes)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken_words(F.col("pieces")).alias("taken"),
        F.array_distinct(F.transform("pieces", lambda p: p["shard"])).alias("shards"),
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: one row per document and pass over its source that takes anything of it.

    A pass that ends inside a document keeps only the words it takes, single-spaced; this happens to one
    document per source. All other texts stay as they are.
    """
    sizes = document_sizes(documents)
    passes = (
        draw_mix(sizes, source_targets(sizes))
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("of"), "size", F.explode("pieces").alias("p"))
        .groupBy("of", "size", "p.pass")
        .agg(F.sum("p.n_words").alias("n_words"))
    )
    # Documents travel as one column, so that their own columns may have any names.
    packed = documents.select(F.col("doc_id").alias("of"), F.struct("*").alias("document"))
    text = F.col("document.text")
    first_words = F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), 1, F.col("n_words").cast("int"))
    mixed = packed.join(passes, "of").withColumn(
        "text", F.when(F.col("n_words") == F.col("size"), text).otherwise(F.array_join(first_words, " "))
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in documents.columns])
