"""Attention-based multiple-instance quality classifier.

A document is a bag of passages and only the document has a label. Every passage is encoded as a vector of
surface statistics: how kinds of characters follow each other, word lengths, and repeated words. A small
network learns an embedding of the passages, gated attention weights over them, and a score of their
weighted sum, all from the document labels. Scoring reads every passage of every text.

Null and empty texts are one empty passage and get a score like any other. Repeated rows get equal
scores. Labels that are null or whose document is missing are left out of the fit. Without labels of both
kinds the score is the share of label 1, or 0.5 when there are none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import corpus_table
from starlens.llm.wordarrays import hash_words, row_chunks, text_bytes

PASSAGE_BYTES = 1024
#: Most documents that a fit learns from, taken in a seeded random order.
MAX_FIT_ROWS = 6000
ACCEPT = 0.7

#: Kinds of bytes: other control, space, line break, digit, capital, small letter, sentence mark, other
#: ASCII sign, and part of a non-ASCII character.
KINDS = np.full(256, 7, dtype=np.int64)
KINDS[:32] = 0
KINDS[32] = 1
KINDS[10] = 2
KINDS[48:58] = 3
KINDS[65:91] = 4
KINDS[97:123] = 5
KINDS[[ord(c) for c in ".,;:'\"?!-()"]] = 6
KINDS[128:] = 8
N_KINDS = 9
N_FEATURES = N_KINDS * N_KINDS + 7


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, row of each) of the passages of the rows that ``offsets`` delimits, at least one per row."""
    text, row_at = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    sizes = np.diff(row_at)
    passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(passages)])
    total = int(first[-1])
    rows = np.repeat(np.arange(len(sizes)), passages)
    of_byte = np.repeat(first[:-1], sizes) + (np.arange(len(text)) - np.repeat(row_at[:-1], sizes)) // PASSAGE_BYTES
    kinds = KINDS[text]
    follows = kinds * N_KINDS
    follows[:-1] += kinds[1:]
    square = N_KINDS * N_KINDS
    pairs = np.bincount(of_byte * square + follows, minlength=total * square).reshape(total, square)
    length = np.bincount(of_byte, minlength=total)
    words = hash_words(data, offsets)
    of_word = of_byte[words.starts] if len(words.starts) else np.zeros(0, dtype=np.int64)
    n_words = np.bincount(of_word, minlength=total)
    per_word = 1 / np.maximum(n_words, 1)
    count = lambda hit: np.bincount(of_word[hit], minlength=total) * per_word
    again = np.zeros(len(of_word), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    keys = np.sort((of_word.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=total) * per_word
    more = [
        count(again),
        distinct,
        count(words.lengths <= 2),
        count(words.lengths >= 15),
        np.bincount(of_word, weights=words.lengths, minlength=total) * per_word / 10,
        np.log1p(n_words) / 5,
        n_words == 0,
    ]
    vectors = np.column_stack([np.sqrt(pairs / np.maximum(length, 1)[:, None]), *more])
    return vectors.astype(np.float32), rows


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


@dataclass
class AttentionModel:
    """Weights of the network: embedding, attention with its gate, and score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, vectors: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (vectors - self.mean) * self.scale
        h = np.tanh(x @ w["embed"] + w["embed_bias"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (t * g) @ w["mix"]  # bounded by the weights, so its exponential is safe
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        e = np.exp(energy)
        bag = np.cumsum(np.diff(rows, prepend=rows[0]) > 0)
        a = e / _sums(e, starts)[bag]
        z = _sums(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "starts": starts, "out": z @ w["score"] + w["bias"]}

    def scores(self, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One score from 0 to 1 per row; ``rows`` ascend and name every row."""
        return 1 / (1 + np.exp(-np.clip(self._forward(vectors, rows)["out"], -30, 30)))

    def gradients(self, vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for every weight."""
        w, f = self.weights, self._forward(vectors, rows)
        h, t, g, a, bag = f["h"], f["t"], f["g"], f["a"], f["bag"]
        d_out = (1 / (1 + np.exp(-np.clip(f["out"], -30, 30))) - labels) / len(labels)
        d_z = d_out[:, None] * w["score"]
        d_a = np.einsum("ij,ij->i", d_z[bag], h)
        d_energy = a * (d_a - _sums(a * d_a, f["starts"])[bag])
        d_tg = d_energy[:, None] * w["mix"]
        d_t, d_g = d_tg * g * (1 - t * t), d_tg * t * g * (1 - g)
        d_h = (a[:, None] * d_z[bag] + d_t @ w["attend"].T + d_g @ w["gate"].T) * (1 - h * h)
        return {
            "embed": f["x"].T @ d_h,
            "embed_bias": d_h.sum(0),
            "attend": h.T @ d_t,
            "gate": h.T @ d_g,
            "mix": (t * g).T @ d_energy,
            "score": f["z"].T @ d_out,
            "bias": d_out.sum(),
        }


def fit_attention(
    vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = 1200, batch: int = 256, seed: int = 7
) -> AttentionModel:
    """Learn from bags of passages with Adam; ``rows`` ascend from 0 and index ``labels``."""
    random = np.random.default_rng(seed)
    hidden, attention = 24, 12
    shapes = {"embed": (vectors.shape[1], hidden), "attend": (hidden, attention), "gate": (hidden, attention)}
    weights = {k: random.normal(0, 1 / np.sqrt(v[0]), v) for k, v in shapes.items()}
    weights |= {"embed_bias": np.zeros(hidden), "mix": np.zeros(attention), "score": np.zeros(hidden)}
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights["bias"] = np.array(np.log(share / (1 - share)))
    model = AttentionModel(vectors.mean(0), 1 / (vectors.std(0) + 0.05), weights)
    if labels.min() == labels.max():
        return model
    first = np.searchsorted(rows, np.arange(len(labels) + 1))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, steps + 1):
        bags = random.integers(0, len(labels), min(batch, len(labels)))
        sizes = first[bags + 1] - first[bags]
        at = np.repeat(first[bags] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        found = model.gradients(vectors[at], np.repeat(np.arange(len(bags)), sizes), labels[bags])
        rate = 0.01 * (1 - step / (steps + 1))
        for k, gradient in found.items():
            m, v = moments[k]
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            weights[k] = weights[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            if weights[k].ndim == 2:
                weights[k] *= 1 - 0.01 * rate
    return model


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in row_chunks(offsets):
            vectors, rows = encode_passages(data, offsets[first : last + 1])
            ids = batch.column("doc_id").take(pa.array(rows + first))
            labels = batch.column("label").take(pa.array(rows + first))
            flat = pa.array(vectors.ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, N_FEATURES, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays([ids, labels, lists], ["doc_id", "label", "vector"])


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS, seed: int = 7) -> AttentionModel:
    """Fit on at most ``max_rows`` labelled documents; ``labels`` has (doc_id, label)."""
    known = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(max_rows)
    passages = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # at most max_rows rows
        .select("doc_id", "label", "text")
        .mapInArrow(_passage_rows, "doc_id long, label double, vector array<float>")
        .toArrow()
    )
    if not len(passages):
        return fit_attention(np.zeros((2, N_FEATURES), np.float32), np.arange(2), np.full(2, 0.5), steps=0)
    table = passages.combine_chunks()
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
    ids, label = table["doc_id"].to_numpy(), table["label"].to_numpy()
    order = np.lexsort((*vectors[:, :4].T, vectors[:, -2], ids))  # the same for any order of arrival
    _, first, rows = np.unique(ids[order], return_index=True, return_inverse=True)
    return fit_attention(vectors[order], rows, label[order][first], seed=seed)


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """(doc_id, score) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            parts = [
                model.scores(*encode_passages(data, offsets[first : last + 1]))
                for first, last in row_chunks(offsets)
            ]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from every fit."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def _fit(spark: SparkSession, documents: DataFrame, tables_dir: str) -> AttentionModel:
    labels = corpus_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_quality(documents, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model fitted on three quarters of the labels."""
    documents = corpus_table(spark, tables_dir, "documents")
    scored = score_quality(documents, _fit(spark, documents, tables_dir))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def accepted_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose quality score reaches the bar, unchanged."""
    model = _fit(spark, documents, tables_dir)
    columns = documents.columns
    text_at = columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text_at))
            for first, last in row_chunks(offsets):
                scores = model.scores(*encode_passages(data, offsets[first : last + 1]))
                yield batch.slice(first, last - first).filter(pa.array(scores >= ACCEPT))

    return documents.mapInArrow(keep, documents.schema)
