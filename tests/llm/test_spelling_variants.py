"""Spelling variants against brute force over all pairs of small made-up vocabularies."""

import random
import re

import pytest

from starlens.llm.spelling_variants import document_spelling_variants, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_brute_force(counts):
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: vs[0] if vs and words[vs[0]] >= 10 * words[w] else None for w, vs in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(6, 9))) for _ in range(160)}
    counts = {w: rng.choice([1, 2, 3, 20, 30, 200, 300, 3000]) for w in words}
    counts |= {"aéaaaaaÉ": 4, "aéaaaaaé": 40, "lonesome": 7}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    occurrences = rows.selectExpr("1L as doc_id", "word", "explode(sequence(1, n)) as copy").select("doc_id", "word")
    found = [tuple(r) for r in spelling_variants(occurrences).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_brute_force(counts)
    assert any(form is not None and root != form for _, form, root, *_ in found)  # a chain of forms


def test_words_of_documents(spark, documents):
    text = "Grammar, grammar GRAMMAR grammar-grammar; grammer " + "grammar1" * 8 + " naïveté naÏveté short"
    rows = [(1, text), (2, "grammer"), (2, "grammer x"), (3, None), (4, ""), (5, "naïveté " * 30_000)]
    counts = {}
    for _, t in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            counts[word] = counts.get(word, 0) + 1
    docs = documents(*rows).selectExpr("*", "'x' as word", "7 as n")
    assert {tuple(r) for r in document_spelling_variants(docs).collect()} == by_brute_force(counts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_no_words(spark, documents, rows):
    docs = documents(*rows)
    assert document_spelling_variants(docs).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert document_spelling_variants(docs).count() == 0
