"""Exact duplicates by progressive refinement: length, then a hash of the head, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import documents, maybe_in, sieve, stored

#: Characters at the start of a text that the second step hashes.
HEAD = 256


def _survivors(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` may occur more than once.  Counting combines before the shuffle; texts do not move."""
    repeated = rows.groupBy(*keys).count().where("count > 1")
    return maybe_in(rows, sieve(repeated, keys), keys)


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def duplicate_members(docs: DataFrame) -> DataFrame:
    """``(digest, doc_id, copies, keep_id, group_size)`` of texts that occur more than once, one row per text and id.

    Null texts count as empty texts.  ``copies`` counts the rows with this text
    and id, ``group_size`` all rows with this text, and ``keep_id`` is the
    largest id among them (null if none has one).  The whole text is hashed only
    for documents that share length and head with another one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same_length = _survivors(rows.withColumn("size", F.length("text")), ["size"])
    same_head = _survivors(same_length.withColumn("head", F.xxhash64(F.substring("text", 1, HEAD))), ["size", "head"])
    members = stored(same_head.select("doc_id", _digest().alias("digest")).groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies")))
    groups = (
        members.groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .where("group_size > 1")
    )
    return stored(members.join(groups, "digest"))


def digest_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A document without an equal keeps itself, in a group of 1.  Repeated rows
    of one id count in ``group_size`` and each get their row.  A row without an
    id is kept, as nothing can name it.  Other columns of ``docs`` are not read.
    No documents give no rows.
    """
    groups = duplicate_members(docs).groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    return (
        docs.select("doc_id", _digest().alias("digest"))
        .join(groups, "digest", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``digest_groups`` without the digests."""
    return digest_groups(docs).drop("text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, that of the largest id.

    Every text stays once, also where ids repeat or are missing; of rows with
    equal text and id, any one stays.  Only rows whose id has copies are shuffled.
    """
    members = duplicate_members(docs)
    dropped = members.where("not doc_id <=> keep_id").select(F.col("digest").alias("_text"), F.col("doc_id").alias("_id"))
    slots = sieve(dropped, ["_id"])
    suspects = maybe_in(docs, slots, ["doc_id"]).withColumn("_digest", _digest())
    settled = suspects.join(dropped, (F.col("_digest") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
    left = maybe_in(docs, slots, ["doc_id"], "left_anti").unionByName(settled.drop("_digest"))
    again = sieve(members.where("doc_id <=> keep_id and copies > 1"), ["doc_id"])
    repeated = maybe_in(left, again, ["doc_id"]).withColumn("_digest", _digest()).dropDuplicates(["doc_id", "_digest"])
    return maybe_in(left, again, ["doc_id"], "left_anti").unionByName(repeated.drop("_digest"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of all documents, with the digest of each text."""
    return digest_groups(documents(spark, folder))
