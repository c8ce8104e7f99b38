"""All stages of the corpus pipeline on a small made-up table with repeated rows and clashing extra columns."""

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlens.llm.mixing import mixed_documents
from starlens.llm.near_duplicates import without_near_duplicates
from starlens.llm.tables import stored
from tests.conftest import tables

CLASHING = {"size": 1, "n_words": "x", "of": 2.0, "document": 3, "rows": 4, "component_id": 5}


@pytest.fixture(scope="module")
def docs(spark):
    """A few stored documents, two of them repeated, with extra columns named like those the stages make."""
    rows = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").where("length(text) < 3000")
    more = rows.unionByName(rows.where("doc_id < 20"))
    return stored(more.withColumns({name: F.lit(value) for name, value in CLASHING.items()}), "test-documents")


def test_one_row_stays_of_each_group(docs):
    kept = without_near_duplicates(docs)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) > 50


def test_mix_keeps_all_columns(docs):
    mixed = mixed_documents(docs.dropDuplicates(["doc_id"]))
    assert mixed.columns == docs.columns
    assert mixed.where("size != 1 OR n_words != 'x' OR n_chars != length(text)").isEmpty()


def test_all_stages(spark, docs):
    folder = tempfile.mkdtemp(prefix="starlens-corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tables('sf0.001')}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    ids = {r.doc_id for r in encoded.select("doc_id").collect()}
    assert ids and ids < known
