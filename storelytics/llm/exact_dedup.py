"""Exact duplicates by sorting documents on their content.

Sampled splitters range-partition the texts and an external sort puts equal
ones next to each other, where whole texts are compared.  All of it runs as
DataFrame operators.  A text with very many copies would fill one partition:
such texts are found first, by counting hashes, and their copies are merged
before the shuffle instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelytics.llm.tables import keep_table, read_corpus, texts_of

# A text with more than one copy in this many rows counts as frequent, so there
# are never more frequent texts than that.
FREQUENT_ONE_IN = 1000


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                     keep_largest: bool = False) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their normalised texts are; a null text counts as
    empty.  Of equal ones the smallest ``doc_id`` stays, or the largest with
    ``keep_largest``; a null ``doc_id`` stays only if the group has no other.
    Where rows repeat the ``doc_id`` that stays, one of them is kept.  An empty
    table gives an empty result.
    """
    rows = texts_of(docs).select("doc_id", normalise(F.col("text")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    most = max(100, docs.count() // FREQUENT_ONE_IN)
    frequent = F.broadcast(keep_table(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"))
                                      .where(F.col("copies") > most).select("hash"), "frequent"))
    first = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")

    # Splitters are sampled from the texts' beginnings and hashes: whole texts would be too much for them.
    by_text = Window.partitionBy("beginning", "hash", "text")
    rare = (rows.join(frequent, "hash", "left_anti").withColumn("beginning", F.substring("text", 1, 32))
            .repartitionByRange("beginning", "hash")
            .select("doc_id", F.first("doc_id").over(by_text.orderBy(first)).alias("keep_id"),
                    F.count(F.lit(1)).over(by_text).alias("group_size"),
                    (F.row_number().over(by_text.orderBy(first)) == 1).alias("kept"), digest))

    many = rows.join(frequent, "hash", "left_semi")
    best = F.max("doc_id") if keep_largest else F.min("doc_id")
    groups = F.broadcast(many.groupBy("text").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                         .select(digest, "keep_id", "group_size"))
    copies = many.select("doc_id", digest).join(groups, "text_sha256")
    # Numbers the rows of one doc_id, not the copies of one text.
    repeat = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("keep_id"))
    copies = copies.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (repeat == 1))
    return rare.unionByName(copies)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table; the newest document of each group stays."""
    return exact_duplicates(read_corpus(spark, folder), keep_largest=True)
