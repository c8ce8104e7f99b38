"""Sampled SentencePiece encodings without replacement, and decoding.

A text can be cut into vocabulary pieces in many ways. The lattice of all ways gives each one a
probability, the product of its pieces' probabilities. ``sample_encodings`` returns the ``samples``
segmentations with the largest Gumbel-perturbed log-probabilities, which is a draw without replacement:

* Suffix masses of the lattice give the chance of every next piece, so that the best perturbed segmentation
  is drawn piece by piece.
* The rest of the space splits into regions, one for each piece at which a segmentation could leave the
  ones found so far. Each region's best perturbed value is drawn below that of the region it came from, and
  a best-first (A*) search opens the region with the largest value next.

The value of the best region left unopened turns each log-probability into the chance that the segmentation
is among the drawn ones. Random numbers depend on the seed and the row key only, so partitioning does not
matter and repeated rows get equal samples.

Pieces never reach across a word start, so the lattice of a text is the chain of its words' lattices, and
each distinct word is worked out once per group of texts. Characters outside the vocabulary become byte
pieces. Null and empty texts give one empty encoding of probability 1. A text with fewer segmentations than
asked for gives them all.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starlens.llm.tables import corpus_table
from starlens.llm.wordarrays import BASE, mix, powers_of_base, row_chunks, text_bytes

SAMPLES = 2
MARK = "▁"  # stands for a space; it opens a word
CHUNK_BYTES = 3 << 18
TABLE_BITS = 21
#: A perturbed value lies at most 37 above its location, for random numbers of 53 bits. A region whose
#: log-mass is this far below that of the whole space can't be the best one.
FARTHEST = 80.0
#: Chances are kept in single precision; what is left of 1 below this is rounding.
LEAST_CHANCE = 1e-6
#: Offset of Zipf's law, by which merge ranks become probabilities.
ZIPF_OFFSET = 2.7
BYTE_PENALTY = 10.0


def _char_codes(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + np.uint64(1))


def _uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Repeatable numbers in (0, 1) for the keys."""
    state = np.uint64(0)
    for key in keys:
        state = mix(np.asarray(key).astype(np.uint64) * BASE + (state ^ BASE))
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


@dataclass
class Pieces:
    """A vocabulary: piece texts, log-probabilities, and a hash table from characters to ids."""

    texts: list[bytes]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_score: float

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model. Scores that are merge ranks become probabilities by Zipf's law."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in plain]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("pieces of this model reach across word starts")
        scores = np.array([model.get_score(i) for i in plain])
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(ZIPF_OFFSET - scores)
        scores -= np.log(np.exp(scores).sum())
        keys = np.zeros(len(plain), dtype=np.uint64)
        for n, piece in enumerate(pieces):
            codes = _char_codes(np.array([*map(ord, piece)]))
            powers = powers_of_base(len(codes))[::-1]
            keys[n] = (codes * powers).sum()
        order = np.argsort(keys)
        byte_ids = np.full(256, model.unk_id())
        for i in ids:
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        texts = [b""] * len(ids)
        for i, piece in zip(plain, pieces, strict=True):
            texts[i] = piece.replace(MARK, " ").encode()
        for value, i in enumerate(byte_ids):
            texts[i] = bytes([value]) if model.is_byte(int(i)) else b"?"
        longest = max(map(len, pieces))
        return cls(texts, keys[order], np.array(plain)[order], scores[order], longest, byte_ids, scores.min() - BYTE_PENALTY)

    def table(self) -> np.ndarray:
        """For the low bits of a key: its index, -1 if no key has them, -2 if several have."""
        slots = (self.keys & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
        table = np.full(1 << TABLE_BITS, -1, dtype=np.int32)
        table[slots] = np.arange(len(slots))
        table[np.flatnonzero(np.bincount(slots, minlength=len(table)) > 1)] = -2
        return table

    def find(self, keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``keys``, index of the piece) of the keys that are pieces."""
        index = table[keys & np.uint64(len(table) - 1)]
        likely = np.flatnonzero(index != -1)
        index = index[likely]
        unsure = np.flatnonzero(index == -2)
        index[unsure] = np.minimum(np.searchsorted(self.keys, keys[likely[unsure]]), len(self.keys) - 1)
        hit = self.keys[index] == keys[likely]
        return likely[hit], index[hit]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of an encoding, as UTF-8."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


@dataclass
class Lattice:
    """Lattices of distinct words, laid end to end with one closing place after each word.

    ``chances[i, n]`` is the probability that the piece at place i has n + 1 characters, ``up_to`` the sums
    of these, and ``ids`` the pieces' ids, -1 for byte pieces.
    """

    chars: np.ndarray
    ids: np.ndarray
    chances: np.ndarray
    up_to: np.ndarray
    ends: np.ndarray


def build_lattice(chars: np.ndarray, sizes: np.ndarray, pieces: Pieces, table: np.ndarray) -> Lattice:
    """The lattices of words, longest first, of the given ``sizes``, whose characters follow each other in ``chars``.

    Work goes by distance from the word's end. The words that reach a distance are the first ones, so their
    places form one slice of every array.
    """
    total, longest = len(chars) + len(sizes), pieces.longest
    closing = np.cumsum(sizes + 1) - 1
    inside = np.ones(total, dtype=bool)
    inside[closing] = False
    padded = np.zeros(total + longest, dtype=chars.dtype)
    padded[np.flatnonzero(inside)] = chars
    codes = _char_codes(padded)
    distances = np.arange(int(sizes.max(initial=0)) + 1)
    reaching = np.searchsorted(-sizes, -distances, side="right")
    borders = np.concatenate([[0], np.cumsum(reaching)])
    places = np.concatenate([closing[:n] - distance for distance, n in zip(distances, reaching, strict=True)])
    ids = np.full((total, longest), -1, dtype=np.int32)
    scores = np.full((longest, total), -np.inf, dtype=np.float32)
    keys = np.zeros(total, dtype=np.uint64)
    for n in range(min(longest, len(distances) - 1)):
        first = borders[n + 1]
        keys = keys[len(keys) - (total - first) :] * BASE + codes[places[first:] + n]
        hits, found = pieces.find(keys, table)
        ids[places[first:][hits], n] = pieces.ids[found]
        scores[n, first:][hits] = pieces.scores[found]
    scores[0, np.isneginf(scores[0])] = pieces.byte_score
    chances = np.zeros((longest, total), np.float32)
    # Log-mass of all ways to the word's end from one place further on, from two, and so on.
    ahead = np.zeros((longest, len(sizes)))
    for distance in distances[1:]:
        n, reach = reaching[distance], min(distance, longest)
        here = slice(borders[distance], borders[distance + 1])
        ways = scores[:reach, here] + ahead[:reach, :n]
        top = ways.max(axis=0)
        ways = np.exp((ways - top).astype(np.float32))
        sums = ways.sum(axis=0)
        chances[:reach, here] = ways / sums
        ahead[1:, :n] = ahead[:-1, :n]
        ahead[0, :n] = top + np.log(sums)
    by_place = np.empty((total, longest), np.float32)
    by_place[places] = chances.T
    return Lattice(padded[:total], ids, by_place, np.cumsum(by_place, axis=1), closing)


@dataclass
class Paths:
    """One segmentation per row, as runs of steps: ``rows[i]:rows[i + 1]`` are row i's pieces.

    ``left`` is the best perturbed value of leaving the segmentation at a step, and ``tried`` a bit mask of
    the piece lengths that are taken already there.
    """

    rows: np.ndarray
    word: np.ndarray
    place: np.ndarray
    size: np.ndarray
    tried: np.ndarray
    left: np.ndarray
    value: np.ndarray
    log_chance: np.ndarray


class Sampler:
    """Draws segmentations for a group of texts, one more for each text at a time."""

    def __init__(self, lattice: Lattice, first: np.ndarray, end: np.ndarray, words: np.ndarray, keys: np.ndarray):
        """Word w runs from place ``first[w]`` to ``end[w]``; ``words[i]:words[i + 1]`` are row i's words."""
        self.lattice, self.first, self.end, self.words, self.keys = lattice, first, end, words, keys
        self.lengths = np.arange(lattice.chances.shape[1])
        self.row_of_word = np.repeat(np.arange(len(keys)), np.diff(words))
        self.found: list[Paths] = []

    def _untried(self, place: np.ndarray, tried: np.ndarray) -> np.ndarray:
        return np.where((tried[:, None] >> self.lengths) & 1, 0, self.lattice.chances[place])

    def _walk(self, word: np.ndarray, place: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, ...]:
        """Draw pieces from each place to its word's end: (word, place, size, tried) in text order."""
        steps, turn = [], len(self.found)
        row = self.row_of_word[word]
        keys = mix(self.keys[row] + (word - self.words[row]).astype(np.uint64) * BASE)
        at = np.arange(len(word))
        while len(at):
            u = _uniform(keys[at] + np.uint64(turn), place[at] - self.first[word[at]])
            # Sums end at 1 up to rounding; no draw may pass the last possible piece.
            limit = np.minimum(u, 1 - 4e-6).astype(np.float32)
            size = (self.lattice.up_to[place[at]] >= limit[:, None]).argmax(axis=1)
            again = np.flatnonzero(tried[at])
            if len(again):
                chances = self._untried(place[at[again]], tried[at[again]])
                sums = np.cumsum(chances, axis=1)
                size[again] = (sums <= (u[again] * sums[:, -1])[:, None]).sum(axis=1)
            steps.append((at, place[at], size, tried[at] | (1 << size)))
            place[at] += size + 1
            tried[at] = 0
            at = at[place[at] < self.end[word[at]]]
        if not steps:
            return word, place, word, tried
        at, places, sizes, masks = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(at, kind="stable")
        return word[at][order], places[order], sizes[order], masks[order]

    def _finish(self, rows: np.ndarray, word: np.ndarray, place: np.ndarray, size: np.ndarray, tried: np.ndarray, opened: np.ndarray, value: np.ndarray) -> None:
        """Draw the best perturbed value of each region that splits off at or after step ``opened``."""
        n = np.diff(rows)
        row = np.repeat(np.arange(len(n)), n)
        taken = self.lattice.chances[place, size].astype(np.float64)
        logs = np.log(taken)
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        before = sums[:-1] - np.repeat(sums[rows[:-1]], n)
        step = np.arange(len(size)) - np.repeat(rows[:-1], n)
        fixed = before[np.minimum(rows[:-1] + opened, len(before) - 1)] if len(before) else np.zeros(len(n))
        can = np.flatnonzero((step >= np.repeat(opened, n)) & (before > np.repeat(fixed, n) - FARTHEST))
        rest = 1 - taken[can]
        more = np.flatnonzero(tried[can] != 1 << size[can])
        rest[more] = self._untried(place[can[more]], tried[can[more]]).sum(axis=1)
        can, rest = can[rest > LEAST_CHANCE], rest[rest > LEAST_CHANCE]
        left = np.full(len(size), -np.inf)
        mass = before[can] + np.log(rest)
        u = _uniform(self.keys[row[can]], step[can], len(self.found), 977)
        # A Gumbel value with this location, given that it stays below the value of the region it left.
        left[can] = mass - np.logaddexp(mass - value[row[can]], np.log(-np.log(u)))
        self.found.append(Paths(rows, word, place, size, tried, left, value, sums[rows[1:]] - sums[rows[:-1]]))

    def draw_first(self) -> None:
        word = np.arange(len(self.first))
        steps = self._walk(word, self.first.copy(), np.zeros(len(word), dtype=np.int64))
        rows = np.searchsorted(self.row_of_word[steps[0]], np.arange(len(self.keys) + 1))
        value = -np.log(-np.log(_uniform(self.keys, 311)))
        self._finish(rows, *steps, np.zeros(len(self.keys), dtype=np.int64), value)

    def best_left(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(value, path, step) of the best unopened region of every row; -inf if none is left."""
        value = np.full(len(self.keys), -np.inf)
        path, step = np.zeros((2, len(self.keys)), dtype=np.int64)
        for number, p in enumerate(self.found):
            full = np.flatnonzero(np.diff(p.rows))
            if len(full):
                top = np.full(len(self.keys), -np.inf)
                top[full] = np.maximum.reduceat(p.left, p.rows[full])
                better = top > value
                hits = np.flatnonzero(p.left == np.repeat(top, np.diff(p.rows)))
                at = hits[np.searchsorted(hits, p.rows[:-1][better])]
                value[better], path[better], step[better] = top[better], number, at
        return value, path, step

    def draw_next(self) -> None:
        """Open the best region of every row and draw its segmentation; rows without one get none."""
        value, path, step = self.best_left()
        heads, branch = [], []
        for number, p in enumerate(self.found):
            rows = np.flatnonzero((path == number) & (value > -np.inf))
            at = step[rows]
            n = at - p.rows[rows]
            take = np.repeat(p.rows[rows] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            heads.append((np.repeat(rows, n), p.word[take], p.place[take], p.size[take], 1 << p.size[take]))
            branch.append((rows, p.word[at], p.place[at], p.tried[at], n))
            p.left[at] = -np.inf
        rows, word, place, tried, n = (np.concatenate(x) for x in zip(*branch, strict=True))
        opened = np.zeros(len(self.keys), dtype=np.int64)
        opened[rows] = n
        start = np.full(len(self.keys), np.iinfo(np.int64).max)
        start[rows] = word
        later = np.flatnonzero(np.arange(len(self.first)) > start[self.row_of_word])
        # The word where the path branches goes on from the branch; all later words start afresh.
        words = np.concatenate([word, later])
        order = np.argsort(words)
        places = np.concatenate([place, self.first[later]])[order]
        masks = np.concatenate([tried, np.zeros(len(later), dtype=np.int64)])[order]
        tail = self._walk(words[order], places, masks)
        heads.append((self.row_of_word[tail[0]], *tail))
        row, *steps = (np.concatenate(x) for x in zip(*heads, strict=True))
        order = np.argsort(row, kind="stable")
        borders = np.searchsorted(row[order], np.arange(len(self.keys) + 1))
        self._finish(borders, *(x[order] for x in steps), opened, value)


def _piece_ids(path: Paths, lattice: Lattice, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of every row's encoding; characters outside the vocabulary become their UTF-8 bytes."""
    ids = lattice.ids[path.place, path.size]
    unknown = np.flatnonzero(ids < 0)
    if not len(unknown):
        return ids, path.rows
    spelt = [chr(c).encode("utf-8", "surrogatepass") for c in lattice.chars[path.place[unknown]]]
    n = np.ones(len(ids), dtype=np.int64)
    n[unknown] = [*map(len, spelt)]
    out = np.repeat(ids, n)
    out[out < 0] = pieces.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
    return out, np.concatenate([[0], np.cumsum(n)])[path.rows]


def sample_texts(texts: list[str], keys: np.ndarray, pieces: Pieces, table: np.ndarray, samples: int) -> Iterator[tuple]:
    """(row, sample, ids, log-probability, inclusion) of every sampled encoding of the texts."""
    marked = [MARK + t.replace(" ", MARK) if t else "" for t in texts]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    row_at = np.concatenate([[0], np.cumsum([*map(len, marked)])]).astype(np.int64)
    opens = chars == ord(MARK)
    opens[1:] &= ~opens[:-1] | np.isin(np.arange(1, len(chars)), row_at)
    starts = np.flatnonzero(opens)
    sizes = np.diff(starts, append=len(chars))
    if len(starts):
        powers = powers_of_base(int(sizes.max()))
        codes = _char_codes(chars) * powers[np.arange(len(chars)) - np.repeat(starts, sizes)]
        _, sample, distinct = np.unique(np.add.reduceat(codes, starts), return_index=True, return_inverse=True)
        by_size = np.argsort(-sizes[sample])
        sample, distinct = sample[by_size], np.argsort(by_size)[distinct]
    else:
        sample = distinct = np.zeros(0, dtype=np.int64)
    n = sizes[sample]
    take = np.repeat(starts[sample] - np.concatenate([[0], np.cumsum(n)[:-1]])[: len(n)], n) + np.arange(n.sum())
    lattice = build_lattice(chars[take], n, pieces, table)
    search = Sampler(
        lattice, (lattice.ends - n)[distinct], lattice.ends[distinct], np.searchsorted(starts, row_at), keys
    )
    search.draw_first()
    for _ in range(samples - 1):
        search.draw_next()
    limit = search.best_left()[0]
    for number, path in enumerate(search.found):
        ids, offsets = _piece_ids(path, lattice, pieces)
        with np.errstate(over="ignore"):
            included = -np.expm1(-np.exp(path.log_chance - limit))
        for row in np.flatnonzero(path.value > -np.inf):
            yield row, number, ids[offsets[row] : offsets[row + 1]], path.log_chance[row], included[row]


SCHEMA = "doc_id long, sample int, piece_ids array<int>, n_pieces int, log_prob double, inclusion double, round_trip boolean"


def sample_encodings(documents: DataFrame, model_file: str, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """One row per document and sampled encoding, best perturbed value first.

    ``log_prob`` is the segmentation's log-probability given the text, ``inclusion`` the chance that it is
    among the samples given the values of the others, and ``round_trip`` whether decoding gives the text back.
    """
    pieces = Pieces.load(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces.table()
        for batch in batches:
            ids = batch.column("doc_id")
            keys = mix(ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64) + np.uint64(seed) * BASE)
            for first, last in row_chunks(text_bytes(batch.column("text"))[1], CHUNK_BYTES):
                texts = batch.column("text").slice(first, last - first).fill_null("").to_pylist()
                rows, number, encoded, log_prob, included = zip(
                    *sample_texts(texts, keys[first:last], pieces, table, samples), strict=True
                )
                same = [pieces.decode(e) == texts[r].encode() for r, e in zip(rows, encoded, strict=True)]
                sizes = np.array([*map(len, encoded)])
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(encoded).astype(np.int32)
                )
                columns = [
                    ids.take(pa.array(np.array(rows) + first)),
                    pa.array(number, pa.int32()),
                    lists,
                    pa.array(sizes, pa.int32()),
                    pa.array(log_prob, pa.float64()),
                    pa.array(included, pa.float64()),
                    pa.array(same),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(encode, SCHEMA)


def decode_pieces(encodings: DataFrame, model_file: str) -> DataFrame:
    """``encodings`` (doc_id, sample, piece_ids, ...) as (doc_id, sample, text). Null encodings give null."""
    pieces = Pieces.load(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if ids is None else pieces.decode(np.array(ids, dtype=np.int64)).decode(errors="replace")
                for ids in batch.column("piece_ids").to_pylist()
            ]
            columns = [batch.column("doc_id"), batch.column("sample"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "text"])

    return encodings.select("doc_id", "sample", "piece_ids").mapInArrow(decode, "doc_id long, sample int, text string")


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled SentencePiece encodings of every document."""
    return sample_encodings(corpus_table(spark, tables_dir, "documents"), default_model())
