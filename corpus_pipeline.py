"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm import line_dedup, near_dedup, packing, substring_dedup, toxicity
from storelytics.llm.tables import keep_table, read_corpus
from storelytics.llm.units import read_ranks

TOXIC_FROM = 0.3


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, as long as the edited text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    model = toxicity.train(toxicity.labelled_texts(docs, read_corpus(spark, folder, "labels")))
    return toxicity.drop_toxic_texts(docs, model, TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one has."""
    return _counted(line_dedup.delete_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Every row is a document of its own, also where rows repeat or lack a ``doc_id``.
    """
    # Written out, so that every later scan finds the same key on a row.
    rows = keep_table(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")
    judged = near_dedup.near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    doc_id = F.col("row.doc_id")
    first = (rows.select("key", F.struct(doc_id.isNull(), doc_id, "key").alias("place"))
             .join(judged.select(F.col("doc_id").alias("key"), "component_id"), "key")
             .groupBy("component_id").agg(F.min("place").alias("first")))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")


def drop_repeated_substrings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without long strings that the corpus still holds twice."""
    return _counted(substring_dedup.remove_repeats(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near deduplication", drop_near_duplicates),
    ("substring deduplication", drop_repeated_substrings),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = keep_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
