"""Prepare a training corpus: filter, de-duplicate, mask secrets, mix sources, encode.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before it kept,
and the folder of the tables, and returns a table. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.llm.mixing import mixed_documents
from starlens.llm.near_duplicates import without_near_duplicates
from starlens.llm.quality import accepted_documents
from starlens.llm.secrets import mask_live_secrets, secret_spans
from starlens.llm.sentence_pieces import default_model, sample_encodings
from starlens.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return accepted_documents(spark, docs, sf_dir)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking credentials; texts without any stay as they are."""
    return mask_live_secrets(docs, stored(secret_spans(docs), "secret-spans"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until each has its share of the words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece encodings of every document of the mix."""
    return sample_encodings(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing the result of each before the next one starts."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
