"""From raw documents to the encoded text of a training mix.

Each stage takes the documents that the one before kept and returns those that
go on; the last adds their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.llm.exact_dedup import without_exact_copies
from payledger.llm.mixing import mixed_documents
from payledger.llm.near_dedup import without_near_copies
from payledger.llm.sentence_pieces import encode_pieces, piece_file
from payledger.llm.shared import table, written
from payledger.llm.toxicity import without_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return without_toxic(docs, table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take and repeat documents until every source has its target share."""
    return mixed_documents(docs)


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and check that they decode."""
    return encode_pieces(docs, piece_file())


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("sentence pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
