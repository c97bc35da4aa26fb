"""How far the sources of a language differ in their words, and by which words.

Terms are counted per language and source.  What a term says about a source depends
on two numbers only: how often the source and how often the language uses it.  So
terms with equal numbers form one cell, whose value is worked out once.  Cells are
ranked by value, with as many places as they have terms, and only the cells
that reach the report are expanded into their terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelytics.llm.tables import keep_table, prepare_workers, read_corpus

# Shares are whole numbers of this many parts, and every count is raised by SMOOTHING.
PARTS, SMOOTHING = 1_000_000_000, 5
# Different (group, term) entries that a task holds before it sends its counts on.
_ENTRIES = 400_000
# Entries of the largest matrix of shares that one task compares.
_CELLS = 4_000_000

# ASCII letters in lower case and all bytes of other characters; anything else parts terms.
_LETTERS = bytes(byte if byte >= 128 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32
                 for byte in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it by language and source; a row without a term marks each group."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in groups.items():
            terms = [None, *(term.decode("utf-8", "surrogatepass") for term in uses)]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.string()),
                 pa.array([0, *uses.values()], pa.int64()), pa.array([0, *map(documents.get, uses)], pa.int64())],
                ["lang", "source", "term", "uses", "documents"])
        groups.clear()

    for batch in batches:
        for k, (lang, source, text) in enumerate(zip(*(column.to_pylist() for column in batch.columns)), 1):
            uses, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            terms = terms_of(text)
            uses.update(terms)
            documents.update(set(terms))
            if k % 256 == 0 and sum(len(uses) for uses, _ in groups.values()) > _ENTRIES:
                yield from counted()
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in ``PARTS``, rounded down; whole numbers throughout."""
    return F.call_function("div", (count.cast("decimal(20,0)") + SMOOTHING) * F.lit(PARTS).cast("decimal(10,0)"),
                           (total + terms * SMOOTHING).cast("decimal(20,0)")) + 1


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of shares between all sources of one block of terms."""
    blank = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    names = blank["source"].to_numpy()
    which, terms = pd.factorize(used["term"])
    shares = np.repeat(blank["share"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    shares[np.searchsorted(names, used["source"].to_numpy()), which] = used["share"].to_numpy(np.int64)
    found = []
    for k in range(len(names) - 1):
        apart = np.abs(shares[k + 1:] - shares[k]).sum(axis=1)
        found.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[k], "item": names[k + 1:],
                                   "value": apart}))
    return pd.concat(found) if found else pd.DataFrame(columns=["lang", "source", "item", "value"])


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, both ways round."""
    blocks = F.greatest(F.ceil(F.col("terms") * F.col("sources") / _CELLS), F.lit(1)).cast("int")
    used = (counts.join(groups, ["lang", "source"])
            .select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term",
                    _share(F.col("uses"), F.col("total"), F.col("terms")).alias("share")))
    # Each block knows all sources and the share of a term that a source never uses.
    blank = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"),
                          F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
                          .otherwise(F.lit(0)).alias("share"))
    one_way = (used.unionByName(blank).groupBy("lang", "block")
               .applyInPandas(_differences, "lang string, source string, item string, value long")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    one_way = keep_table(one_way, "source-pairs")
    return one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                                              "value"))


def _telling_terms(counts: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """``lang, source, item, value, rank`` of the terms that each source uses most above its language."""
    number = ["lang", "source", "uses", "lang_uses"]
    cells = counts.groupBy(*number).agg(F.count(F.lit(1)).alias("n")).join(groups, ["lang", "source"])
    above = (_share(F.col("uses"), F.col("total"), F.col("terms"))
             - _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms")))
    cells = cells.withColumn("value", above).where("value > 0")
    # Each value has a term at least, so the ``most`` highest values are enough to count places from.
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("n").alias("n"))
              .withColumn("nth", F.row_number().over(group)).where(F.col("nth") <= most)
              .withColumn("before", F.sum("n").over(group.rowsBetween(Window.unboundedPreceding, -1)))
              .where(F.coalesce("before", F.lit(0)) < most).select("lang", "source", "value"))
    chosen = cells.join(values, ["lang", "source", "value"]).select(*number, "value")
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (counts.join(chosen, number).select("lang", "source", F.col("term").alias("item"), "value")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most))


def source_divergence(docs: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` lists the other sources of the language, the most different
    first; ``value`` is the difference of their shares summed over all terms.  Part
    ``term`` lists up to ``most_terms`` terms that the source uses more than its
    language does, by the difference of the two shares.  A share is a count, plus five, in
    billionths of the total, rounded down, plus one.  Equal values are ordered by item, bytewise.

    Only terms in at least ``least_documents`` documents of the language count;
    repeated rows are documents of their own.  Null texts, languages and sources are
    empty ones.  A source without terms is compared like any other.  Columns other
    than ``text``, ``lang`` and ``source`` have no effect; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    partial = texts.mapInArrow(_count_terms, "lang string, source string, term string, uses long, documents long")
    counted = keep_table(partial.groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents")), "term-counts")
    kept = (counted.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))
    counts = keep_table(counted.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    totals = counts.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = (counts.groupBy("lang", "term").agg(F.sum("uses").alias("uses"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("uses").alias("lang_total")))
    groups = counted.where("term is null").select("lang", "source")
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = keep_table(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sources, "lang")
                        .na.fill(0, ["total", "terms", "lang_total"]), "source-groups")

    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(counts, groups).withColumn("rank", F.row_number().over(place))
    terms = _telling_terms(counts, groups, most_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select(columns)))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources in the whole ``documents`` table."""
    return source_divergence(read_corpus(spark, folder))
