"""Phrase collocations against a direct count over small made-up texts."""

import random
import re
from collections import Counter

import pytest

from starlens.llm import collocations as C

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_brute_force(rows, most):
    total, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in f.items():
        if len(words) < 2 or a < 10:
            continue
        around = [n for (other, *w), n in f.items() if other == lang and len(w) == 3 > len(words) and words in (w[:2], w[1:])]
        if any(n >= 10 and 100 * n >= 50 * a for n in around):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = f[(lang, *words[:k])], f[(lang, *words[k:])]
            cuts.append((10**6 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, ranked in found.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most])
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["a", "b", "New", "york", "City", "é", "É", "ﬀ", "x\x1fy", "|", " "]
    texts = []
    for _ in range(300):
        n = rng.choice([0, 1, 2, 3, 40])
        ends = rng.choices([" ", "\t ", ", ", ".", "\n", "\x0b"], [60, 5, 4, 2, 2, 1], k=n)
        texts.append((rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + end for end in ends)))
    texts += [("en", None), ("en", ""), ("de", " .. "), ("en", "New York City " * 20_000)]
    return texts


@pytest.mark.parametrize("limits", [{}, {"WIDE": 5}, {"TEXT_BYTES": 500, "BLOCK_ENTRIES": 3}])
def test_equals_direct_count(spark, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(C, name, value)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'q' as phrase")
    for most in (2000, 7):
        result = C.collocations(docs.repartition(5), most)
        assert result.columns == COLUMNS
        assert sorted(tuple(r) for r in result.collect()) == sorted(by_brute_force(rows, most))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a b", 2, 3 * 10**12 + 1), ("en", "a", 1, 4 * 10**12 + 3), ("en", "b", 1, 5 * 10**12 + 7)]
    table = spark.createDataFrame(counts, "lang string, phrase string, size int, n long")
    monkeypatch.setattr(C, "phrase_counts", lambda docs: table)
    (_, a), (_, l), (_, r) = [c[2:] for c in counts]
    assert C.collocations(None).first().score == 10**6 * a * a // (l * r)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
