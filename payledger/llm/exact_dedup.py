"""Exact deduplication of documents, safe for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.shared import table, written

# Every run of white space that is not one single space already.
LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

EXACT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
), g AS (
    SELECT body, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY body
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM t JOIN g USING (body)
"""


def plain_text(text: Column) -> Column:
    """The text compared: null as empty, each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LOOSE_SPACE, " ")


def exact_copies(docs: DataFrame, salts: int = 32) -> DataFrame:
    """For every row of ``docs`` the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; the row with
    the smallest ``doc_id`` of equal texts stays.  Texts meet under their
    digest, but at each of three stages only whole equal texts combine: within
    a task, within a salted part of the digest's group, and over all salts.  A
    text with billions of copies so reaches the last stage as ``salts`` rows.

    Null texts equal empty ones.  Rows that repeat an id with the same text are
    one document and get the same answer.  A row with a null id never stands
    for others unless all of them lack an id.  Two different texts with one
    SHA-256 digest, of which none are known, end the job with an error.
    """
    body = docs.select("doc_id", plain_text(F.col("text")).alias("body"))
    hashed = body.withColumn("text_sha256", F.sha2("body", 256))
    rows = written(hashed.select("doc_id", "text_sha256"), "exact-digests")
    salted = (
        hashed.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "salt", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    texts = salted.groupBy("text_sha256", "body").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    groups = texts.groupBy("text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts")
    ).select(
        "text_sha256", "keep_id",
        F.when(F.col("texts") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest")).cast("long")).alias("group_size"),
    )
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_copies(docs: DataFrame, salts: int = 32) -> DataFrame:
    """``docs`` with one row of each text; all columns stay.

    The row with the smallest ``doc_id`` stays, one without an id only if all
    lack it.  Whole rows are compared, not ids, so repeated rows count as copies
    and an id that stands on two texts loses neither.
    """
    body = plain_text(F.col("text"))
    rows = docs.select(
        F.sha2(body, 256).alias("digest"), F.pmod(F.hash("doc_id"), F.lit(salts)).alias("salt"), F.xxhash64(body).alias("low"), F.xxhash64(body).alias("high"),
        F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")).alias("turn"), F.struct("*").alias("document"),
    )
    first = [F.min("low").alias("low"), F.max("high").alias("high"), F.min("turn").alias("turn"), F.min_by("document", "turn").alias("document")]
    texts = rows.groupBy("digest", "salt").agg(*first).groupBy("digest").agg(*first)
    one = F.when(F.col("low") == F.col("high"), F.col("document")).otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest")).cast(texts.schema["document"].dataType))
    return texts.select(one.alias("document")).select("document.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: who stays, and for how many."""
    return exact_copies(table(spark, folder, "documents"))
