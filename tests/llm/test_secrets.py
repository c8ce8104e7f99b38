"""Which values count as live credentials. All keys and addresses are made up for the tests."""

from starlens.llm import secrets

KEY = "Zx81Kq02LmPw55TtRr9"
OPAQUE = "q7RzT2mXk9LbV4nWc8Yd"


def masked(docs):
    return {r.doc_id: r.text for r in secrets.mask_live_secrets(docs, secrets.secret_spans(docs)).collect()}


def test_a_key_in_two_of_many_sources_is_live(documents):
    rows = [(i, "nothing here", f"s{i}") for i in range(12)]
    rows += [(20, f"password={KEY}", "s0"), (21, f"password={KEY}", "s1")]
    rows += [(30 + i, f"password=Example{KEY}", f"s{i}") for i in range(8)]
    found = masked(documents(*rows))
    assert found[20] == found[21] == "[secret]"
    assert all(found[30 + i] == f"password=Example{KEY}" for i in range(8))


def test_addresses_and_slugs_are_no_secrets(documents):
    clean = [
        "see example.com/Articles/2024/Report-Final now",
        "see com/Articles/2024/Report-Final now",
        f"see https://example.org/watch/{OPAQUE}?x={OPAQUE} now",
        f"in /usr/share/{OPAQUE}/file",
        "the Annual-Report-2024-Final-Version",
    ]
    found = masked(documents(*enumerate(clean), (50, f"use {OPAQUE} here"), (51, f"db://me:{OPAQUE}@host/x")))
    assert [found[i] for i in range(len(clean))] == clean
    assert found[50] == "use [secret] here"
    assert OPAQUE not in found[51]


def test_an_opaque_value_in_many_documents_of_one_source_is_an_identifier(documents):
    found = masked(documents(*[(i, f"build {OPAQUE} done") for i in range(40)]))
    assert set(found.values()) == {f"build {OPAQUE} done"}
