import pytest

from starlens.llm.tables import stored

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, source) rows."""

    def build(*rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
        return stored(spark.createDataFrame(full, DOCUMENT), "test-documents")

    return build
