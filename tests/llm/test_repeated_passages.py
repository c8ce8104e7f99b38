"""Repeated passages inside text without full stops. All words are made up for the tests."""

import random

import pyarrow as pa

from starlens.llm import repeated_passages
from starlens.llm.wordarrays import hash_words, text_bytes


def test_short_passages_in_long_sentences_are_found(documents):
    pick = random.Random(5)
    words = lambda n: [f"w{pick.randrange(10**9)}" for _ in range(n)]
    rows, own = [], {}
    for i in range(400):
        passage = words(51 + i % 10)
        for doc_id in (i, 1000 + i):
            before, after = words(pick.randint(20, 60)), words(pick.randint(20, 60))
            own[doc_id] = before, passage, after
            rows.append((doc_id, " ".join(before + passage + after)))
    found = {r.doc_id: r.text.split() for r in repeated_passages.remove_repeats(documents(*rows)).collect()}
    for doc_id, (before, passage, after) in own.items():
        left = found[doc_id]
        assert left[: len(before)] == before and left[-len(after) :] == after
        kept = len(left) - len(before) - len(after)
        assert kept == len(passage) if doc_id < 1000 else kept <= 8 + 9


def test_sentences_do_not_depend_on_other_rows():
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abc", k=pick.randint(1, 60))) for _ in range(300)]

    def sizes(rows):
        data, offsets = text_bytes(pa.array(rows))
        return [int(n) for n in repeated_passages.sentences(data, hash_words(data, offsets))[1]]

    together = sizes(texts)
    assert [b - a for a, b in zip(together, together[1:], strict=False)] == [sizes([t])[1] for t in texts]


def test_shared_runs_are_compared_once_per_group_of_texts(documents, monkeypatch):
    pick = random.Random(8)
    words = lambda n: " ".join(f"w{pick.randrange(10**9)}" for _ in range(n)) + "."
    shared = [words(9) for _ in range(6)]
    rows = [(i, f"{words(40)} {' '.join(shared)} {words(40)}") for i in range(600)] + [(None, " ".join(shared))]
    docs = documents(*rows).coalesce(2)
    places = repeated_passages.run_places(docs, 5).collect()
    sent = [run for r in places if not r.later for run in r.runs]
    known = sum(len(r.runs) for r in places if r.later)
    assert max(sent.count(run) for run in set(sent)) <= 2
    assert known > 590 * 4

    whole = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert whole[0] == rows[0][1] and whole[None] == rows[-1][1]
    assert all(shared[2] not in whole[i] for i in range(1, 600))
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 1000)
    assert {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()} == whole
