"""Exact Jaccard self-join of documents on word shingles, size-aware, giving groups of near copies.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least the
threshold. The join keeps every link between different sets:

1. Documents with equal sets count as one set.
2. Sets that cannot have a partner are dropped. A set and its partner share most of their shingles, so most
   shingles of a set must occur in other sets too. This is tested on the smallest hashes of every set
   first and then on all shingles of the sets that are left.
3. Shingles are ordered from rare to frequent. Small sets enumerate all two-shingle subsets of their rare
   end, large sets their single shingles; sets that share an entry of the inverted lists are candidates.
   The size at which sets count as large is the one with the lowest estimated cost.
4. Candidates are compared exactly. Lists are not expanded into all pairs: every set is compared with one
   set per list first. Where a list still holds sets that are not connected, blocks of sets are compared
   with each other, and each comparison returns what it connects, not its pairs.

Null texts count as empty. Empty sets link with nothing. Repeated rows are documents with equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.components import connected_components
from starlens.llm.shingles import chunked_sets, set_ids
from starlens.llm.tables import corpus_table, stored

THRESHOLD = 75  # per cent
SIZE_LIMITS = (0, 8, 16, 32, 64, 128)
#: Rounds in which every set is compared with one set per list only.
HUB_ROUNDS = 2
#: Sets in a block of a cell, and shingles that are compared at a time.
BLOCK_SETS = 1000
COLUMNS = 2048


def least_shared(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return -(-THRESHOLD * n // 100)


def document_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, set_id, n_shingles) of every document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, offsets in chunked_sets(batches):
            columns = [rows.column("doc_id"), pa.array(set_ids(hashes, offsets)), pa.array(np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n_shingles"])

    return documents.select("doc_id", "text").mapInArrow(sets, "doc_id long, set_id long, n_shingles long")


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _dealt(keys: np.ndarray, shards: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per shard with the columns' values whose key falls into it, as lists."""
    shard = (mix_shard(keys) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    found, sizes = np.unique(shard, return_counts=True)
    lists = [_lists(values[order], sizes) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(found), *lists], ["shard", *columns])


def mix_shard(keys: np.ndarray) -> np.ndarray:
    """The bits of a hash that deal it to a shard."""
    return keys.view(np.uint64) >> np.uint64(3)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, lengths) of the runs of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return starts, np.diff(starts, append=len(values))


def promising_sets(documents: DataFrame, shards: int) -> DataFrame:
    """Ids of the sets whose smallest hashes occur in other sets often enough for a partner to exist.

    With ``extra`` more hashes than a set may miss in a partner, at least ``extra`` of them are shared.
    A task sends each shingle once, whatever the number of its documents that hold it.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, offsets in chunked_sets(batches):
            ids, first = np.unique(set_ids(hashes, offsets), return_index=True)
            n = np.diff(offsets)[first]
            ids, first, n = ids[n > 0], first[n > 0], n[n > 0]
            if not len(n):
                continue
            size = n - least_shared(n) + _extra(n)
            at = np.repeat(offsets[first] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
            tokens, owner = hashes[at].view(np.int64), np.repeat(ids, size)
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], owner[order]
            starts, lengths = _runs(tokens)
            here = np.repeat(lengths > 1, lengths)  # shared inside this chunk: known without asking
            known, counts = np.unique(owner[here], return_counts=True)
            yield _dealt(
                np.concatenate([tokens[starts], known]),
                shards,
                {
                    "token": np.concatenate([tokens[starts], np.zeros_like(known)]),
                    "owner": np.concatenate([owner[starts], known]),
                    "n": np.concatenate([np.where(lengths > 1, -1, 0), counts]),
                },
            )

    def answer(group: pa.Table) -> pa.Table:
        token, owner, n = (_flat(group, c) for c in ("token", "owner", "n"))
        sums = n > 0
        asked = np.flatnonzero(~sums)
        order = asked[np.lexsort((owner[asked], token[asked]))]
        starts, lengths = _runs(token[order])
        several = np.zeros(len(starts), dtype=bool)
        if len(order):
            differs = owner[order] != owner[order][np.repeat(starts, lengths)]
            several = np.logical_or.reduceat(differs | (n[order] == -1), starts)
        # A shingle that its chunk knows to be shared has been counted there.
        found = order[np.repeat(several, lengths) & (n[order] == 0)]
        ids, back = np.unique(np.concatenate([owner[found], owner[sums]]), return_inverse=True)
        total = np.bincount(back, weights=np.concatenate([np.ones(len(found)), n[sums]]), minlength=len(ids))
        return pa.Table.from_batches([_dealt(ids, shards, {"owner": ids, "n": total.astype(np.int64)})])

    def add(group: pa.Table) -> pa.Table:
        ids, back = np.unique(_flat(group, "owner"), return_inverse=True)
        total = np.bincount(back, weights=_flat(group, "n"), minlength=len(ids))
        return pa.table({"set_id": ids, "n_shared": total.astype(np.int64)})

    messages = documents.select("text").mapInArrow(
        send, "shard long, token array<long>, owner array<long>, n array<long>"
    )
    return (
        messages.groupBy("shard")
        .applyInArrow(answer, "shard long, owner array<long>, n array<long>")
        .groupBy("shard")
        .applyInArrow(add, "set_id long, n_shared long")
    )


def _extra(n: np.ndarray) -> np.ndarray:
    return np.minimum(n // 16 + 1, least_shared(n))


def _flat(group: pa.Table, column: str) -> np.ndarray:
    return group[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def full_sets(documents: DataFrame) -> DataFrame:
    """(set_id, tokens) of every document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, offsets in chunked_sets(batches):
            tokens = _lists(hashes.view(np.int64), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(hashes, offsets)), tokens], ["set_id", "tokens"])

    return documents.select("text").mapInArrow(sets, "set_id long, tokens array<long>")


def rare_first(sets: DataFrame, shards: int) -> DataFrame:
    """(set_id, n, missing, tokens, uses) of the sets that share enough shingles to have a partner.

    ``tokens`` are the shingles shared with other sets, from rare to frequent, and ``uses`` how many sets
    hold them. ``missing`` counts the set's shingles that no other set holds.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            n = tokens.value_lengths().to_numpy(zero_copy_only=False)
            flat = tokens.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(batch.column("set_id").to_numpy(zero_copy_only=False), n)
            yield _dealt(flat, shards, {"token": flat, "owner": owner})

    def count(group: pa.Table) -> pa.Table:
        token, owner = _flat(group, "token"), _flat(group, "owner")
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        _, lengths = _runs(token)
        uses = np.repeat(lengths, lengths)
        shared = uses > 1
        return pa.Table.from_batches(
            [_dealt(owner[shared], shards, {"token": token[shared], "owner": owner[shared], "uses": uses[shared]})]
        )

    def collect(group: pa.Table) -> pa.Table:
        token, owner, uses = (_flat(group, c) for c in ("token", "owner", "uses"))
        order = np.lexsort((token, uses, owner))
        starts, lengths = _runs(owner[order])
        return pa.table(
            {
                "set_id": owner[order][starts],
                "tokens": _lists(token[order], lengths),
                "uses": _lists(uses[order], lengths),
            }
        )

    ordered = (
        sets.select("set_id", "tokens")
        .mapInArrow(send, "shard long, token array<long>, owner array<long>")
        .groupBy("shard")
        .applyInArrow(count, "shard long, token array<long>, owner array<long>, uses array<long>")
        .groupBy("shard")
        .applyInArrow(collect, "set_id long, tokens array<long>, uses array<long>")
    )
    sizes = sets.select("set_id", F.size("tokens").alias("n"))
    return (
        ordered.join(sizes, "set_id")
        .withColumn("missing", F.col("n") - F.size("tokens"))
        .where(F.size("tokens") * 100 >= F.col("n") * THRESHOLD)
    )


def list_entries(sets: DataFrame) -> DataFrame:
    """(entry, set_id, n, centrality): the inverted-list entries under which a set meets every possible partner.

    A set that misses at most ``m`` shingles in a partner meets it in its ``m + 1`` rarest shingles, and
    in two of its ``m + 2`` rarest ones. Shingles that no other set holds come first and need no entry.
    ``centrality`` is how many sets hold a shingle of the set, on average.
    """
    may_miss = "n - int(ceil(n * {t} / 100))".format(t=THRESHOLD)
    ends = sets.selectExpr(
        "set_id",
        "n",
        "aggregate(uses, 0L, (sum, u) -> sum + u) / n AS centrality",
        f"slice(tokens, 1, greatest({may_miss} + 1 - missing, 0)) AS single",
        f"slice(tokens, 1, greatest({may_miss} + 2 - missing, 0)) AS paired",
        f"aggregate(slice(uses, 1, greatest({may_miss} + 1 - missing, 0)), 0L, (sum, u) -> sum + u) AS scan",
    )
    pairs = "size(paired) * (size(paired) - 1) / 2"
    costs = ends.selectExpr(*[f"sum(if(n <= {x}, {pairs}, scan)) AS x{x}" for x in SIZE_LIMITS]).first()
    small = min(SIZE_LIMITS, key=lambda x: costs[f"x{x}"] or 0)
    # Small sets that are large enough to link with a large one are in the lists of both kinds.
    singles = ends.where(f"n * 100 >= {THRESHOLD} * ({small} + 1)").selectExpr("explode(single) AS entry", "set_id", "n", "centrality")
    subsets = ends.where(f"n <= {small}").selectExpr(
        "explode(flatten(transform(paired, (a, i) ->"
        " transform(slice(paired, i + 2, size(paired)), b -> xxhash64(least(a, b), greatest(a, b)))))) AS entry",
        "set_id",
        "n",
        "centrality",
    )
    return singles.unionByName(subsets)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets reach the threshold."""
    one = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("of_a"))
    other = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * THRESHOLD)
        .select("a", "b")
    )


def connect(group: pa.Table) -> pa.Table:
    """(a, b): every set of the group that links with others, and the smallest set connected to it."""
    ids, at = np.unique(group["set_id"].to_numpy(), return_index=True)
    tokens = group["tokens"].take(pa.array(at)).combine_chunks()
    n = tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, token, uses = np.unique(tokens.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(ids)), n), uses > 1
    column = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], column[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    both = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        x, y = np.searchsorted(token, [first, first + COLUMNS])
        part = np.zeros((len(ids), COLUMNS), dtype=np.float32)
        part[owner[x:y], token[x:y] - first] = 1
        both += part @ part.T
    linked = both * 100 >= (n[:, None] + n - both) * THRESHOLD
    np.fill_diagonal(linked, True)  # shingles of one set only were not counted
    root = np.arange(len(ids))
    while True:
        least = np.where(linked, root, len(ids)).min(axis=1)
        if np.array_equal(least, root):
            break
        root = least
    others = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"a": ids[others], "b": ids[root[others]]})


def connect_lists(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): sets that are connected, from comparing all sets that share one of the ``lists`` (set_id, hub).

    Lists with common sets form a cell. A cell's sets are dealt to blocks of about ``BLOCK_SETS``, and each
    pair of blocks is compared in a task of its own, so that the largest cell is worked on by many.
    """
    cells = stored(connected_components(lists.selectExpr("set_id AS a", "hub AS b")), "near-duplicate-cells")
    blocks = cells.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    dealt = cells.join(blocks, "component").selectExpr(
        "node AS set_id", "component", "pmod(xxhash64(node), blocks) AS own", "explode(sequence(0L, blocks - 1)) AS other"
    )
    pairs = ("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    members = dealt.join(sets.select("set_id", "tokens"), "set_id").select("set_id", "tokens", *pairs)
    return members.groupBy("component", "i", "j").applyInArrow(
        lambda group: connect(group.select(["set_id", "tokens"])), "a long, b long"
    )


def linked_sets(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of the sets that link with another one, directly or through others."""
    links, groups = None, None
    for turn in range(HUB_ROUNDS + 1):
        here = entries.withColumn("component", F.col("set_id"))
        if groups is not None:
            here = entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
                "component", F.coalesce("component", "set_id")
            )
        # A text that was copied with changes is closer to each copy than they are to each other, and its
        # shingles are the most common ones. The next round tries another set of the list.
        first = F.col("centrality") if turn == 0 else F.xxhash64("set_id").cast("double")
        # Only lists that hold sets of several components can add anything.
        hubs = (
            here.groupBy("entry")
            .agg(
                F.max(F.struct(first, "set_id", "component")).alias("hub"),
                F.min("component").alias("least"),
                F.max("component").alias("most"),
            )
            .where("least <> most")
            .selectExpr("entry", "hub.set_id AS hub", "hub.component AS hub_component")
        )
        lists = here.join(hubs, "entry")
        if turn < HUB_ROUNDS:
            # The set that a set meets in most lists is the likeliest partner.
            pairs = (
                lists.where("component <> hub_component")
                .groupBy("set_id", "hub")
                .agg(F.count(F.lit(1)).alias("times"))
                .groupBy("set_id")
                .agg(F.max(F.struct("times", "hub")).alias("best"))
                .selectExpr("set_id AS a", "best.hub AS b")
            )
            found = similar_pairs(pairs, sets)
        else:
            found = connect_lists(lists.select("set_id", "hub").distinct(), sets)
        found = stored(found, "near-duplicate-links")
        links = found if links is None else links.unionByName(found)
        groups = stored(connected_components(links), "near-duplicate-groups")
    return groups


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; see the module's description."""
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = stored(document_sets(documents), "document-sets")
    distinct = ids.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    hopeful = stored(
        promising_sets(documents, shards)
        .join(distinct, "set_id")
        .where(f"n_shared >= least(n div 16 + 1, ceil(n * {THRESHOLD} / 100))")
        .select("doc_id"),
        "promising-sets",
    )
    sets = stored(full_sets(documents.join(hopeful, "doc_id", "left_semi")).dropDuplicates(["set_id"]), "full-sets")
    entries = stored(list_entries(stored(rare_first(sets, shards), "rare-first")), "list-entries")
    groups = linked_sets(entries, sets)
    named = ids.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component",
        # Empty sets link with nothing, not even with each other.
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")),
    )
    first = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest document of its group of near copies."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that are the first of their group of near copies, unchanged, each once.

    Only rows whose ``doc_id`` repeats are shuffled to find one of them.
    """
    firsts = near_duplicate_groups(documents).where("doc_id = component_id")
    firsts = stored(firsts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")), "first-documents")
    once = documents.join(firsts.where("rows = 1"), "doc_id", "left_semi")
    if firsts.where("rows > 1").isEmpty():
        return once.select(*documents.columns)
    repeated = documents.join(firsts.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).select(*documents.columns)
