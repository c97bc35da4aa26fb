"""Near-duplicate documents: min-hash bands propose, full shingle sets decide.

1. Every document becomes its distinct 5-word shingles, and these a signature
   of minima under universal hash functions.  Documents with equal sets form
   one class, which goes on as a single member.
2. Members that agree on a band of the signature share a bucket.  The first and
   the last member of a bucket are its centres.  Each member is compared with the few centres
   that its signature resembles most; links that the full sets confirm give components.
3. Members of buckets that still hold several components meet once more, on the
   rarest shingles of their sets.  Two similar sets, read from the rarest shingle on, have
   one in common before a quarter of the larger and a seventh of the smaller set is over.  What
   follows that shingle bounds how much the two can share, so members whose sizes rule out a link
   there do not meet, and neither do texts just below the threshold, however many there are.  Who
   meets another component is compared with its sets.

Large components are dealt out as a grid of blocks, so one task never holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelytics.llm.components import connected_components
from storelytics.llm.shingles import shingle_set, signature
from storelytics.llm.tables import keep_table, map_rows, prepare_workers, read_corpus, text_keys, texts_of

# 32 bands of 4 minima: a pair at similarity 0.75 shares no band once in 200,000 cases.
BANDS, ROWS = 32, 4
# Share of equal minima from which a member is compared with a centre in full, and with how many at most.
PROMISING, CENTRES = 0.6, 3
# Members in one block of a large component.
BLOCK = 1000


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, classes, minima = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            classes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            # 16 bits of each minimum make up the bands' keys.
            minima.append(signature(shingles, BANDS * ROWS).astype(np.uint16).tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "n_shingles": sizes,
                            "class": classes, "minima": minima})


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Sorted as signed numbers, which is what Spark has.
        yield pd.DataFrame({"id": batch["id"], "shingles": [np.sort(shingle_set(t).view(np.int64)) for t in batch["text"]]})


def _block(col: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64(col), F.col(blocks)).cast("int")


def _linked(percent: int):
    def compare(key, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The asked documents that are similar enough to a held one, with that one."""
        links = []
        if len(asked) and len(held):
            sets = held["shingles"].to_list()
            sizes = np.array([len(s) for s in sets])
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            everything, ids = np.concatenate(sets), held["id"].to_numpy()
            for one, mine in zip(asked["id"], asked["shingles"]):
                at = np.minimum(np.searchsorted(mine, everything), len(mine) - 1)
                common = np.add.reduceat((mine[at] == everything).astype(np.int64), starts)
                similar = (100 * common >= percent * (len(mine) + sizes - common)) & (ids != one)
                if similar.any():
                    links.append((one, ids[similar.argmax()]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return compare


def _confirm(proposed: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between proposed documents and members of the component each was proposed to."""
    asked = proposed.groupBy("component").agg(F.count(F.lit(1)).alias("n_asked"))
    held = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_held"))
    grid = asked.join(held, "component").select(
        "component", F.ceil(F.col("n_asked") / BLOCK).cast("int").alias("asked_blocks"),
        F.ceil(F.col("n_held") / BLOCK).cast("int").alias("held_blocks"))

    def dealt(rows: DataFrame, mine: str, other: str) -> DataFrame:
        rows = rows.join(grid, "component").withColumn(mine, _block("id", f"{mine}_blocks"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
        rows = rows.join(sets, "id").select("id", "component", "asked", "held", "shingles")
        # New column identities: both sides of the cogroup hold the same sets.
        return rows.toDF(*rows.columns).groupBy("component", "asked", "held")

    return dealt(proposed, "asked", "held").cogroup(dealt(components, "held", "asked")).applyInPandas(
        _linked(percent), "a long, b long")


def _resembling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members whose signature resembles that of their centre, with the share of equal minima."""
    for batch in batches:
        member, centre = (np.frombuffer(b"".join(batch[name]), np.uint16).reshape(-1, BANDS * ROWS)
                          for name in ("minima", "centre_minima"))
        share = (member == centre).mean(axis=1)
        yield pd.DataFrame({"id": batch["id"], "component": batch["centre"], "share": share})[share >= PROMISING]


def _likeliest_centres(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Each member with the centres of its buckets that it resembles most: ``id, component``."""
    minima = classes.select("id", "minima")
    pairs = (buckets.select("id", F.explode(F.array("low", "high")).alias("centre")).where("id != centre").distinct()
             .join(minima, "id").join(minima.toDF("centre", "centre_minima"), "centre"))
    near = pairs.mapInPandas(_resembling, "id long, component long, share double")
    # A member has two centres in each of its buckets at most.
    best = F.slice(F.sort_array(F.collect_list(F.struct("share", "component")), asc=False), 1, CENTRES)
    return near.groupBy("id").agg(best.alias("best")).select("id", F.explode("best.component").alias("component"))


def _early_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, id, n, reach`` where a member may meet one of another component.

    ``members`` has ``id`` and ``component``.  All sets are read in one order, the
    shingles that fewest members have first.  Two sets whose first common shingle this is share no more than
    what follows it in either, so a similar set has ``reach`` shingles at most.  ``n`` is the member's own number.
    """
    rows = sets.join(members, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = (rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), (F.min("component") < F.max("component")).alias("mixed"))
              .where("times > 1"))
    own = Window.partitionBy("id")
    # Shingles that nobody else has come first, so counting them is enough.
    place = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("times", "shingle")) - 1
    return (rows.join(shared, "shingle").withColumn("place", place)
            .where(F.col("mixed") & (100 * F.col("place") <= (100 - percent) * F.col("n")))
            .select("shingle", "id", "n", F.floor((100 * F.col("n") - (100 + percent) * F.col("place")) / percent).alias("reach")))


def _meetings(early: DataFrame, labelled: DataFrame, largest_only: bool) -> DataFrame:
    """``id, component``: members, and the larger components that they meet on an early shingle, or only the largest."""
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    rows = early.join(labelled.join(sizes, "component").select("id", F.struct("members", "component").alias("of")), "id")
    held = rows.groupBy("shingle", F.col("of").alias("other")).agg(F.min("n").alias("least"), F.max("reach").alias("furthest"))
    if largest_only:
        held = held.groupBy("shingle").agg(F.max(F.struct("other", "least", "furthest")).alias("held")).select("shingle", "held.*")
    met = rows.join(held, "shingle").where("of < other and least <= reach and n <= furthest")
    met = met.groupBy("id").agg(F.max("other").alias("other")) if largest_only else met.select("id", "other").distinct()
    return met.select("id", F.col("other.component").alias("component"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct 5-word shingles share
    at least ``percent`` percent of their union; a component is everything
    reachable over links, named by its smallest ``doc_id``, whose document is
    the one kept.  Texts without words have no shingles, link with nothing and
    are kept.  Rows that repeat or lack a ``doc_id`` are documents of their own; a
    component in which no row has one has no name, and all of its rows are kept.
    Other columns have no effect.  An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = texts_of(docs).withColumns(text_keys())
    sketches = keep_table(map_rows(texts.select("doc_id", "version", "text"), _sketch,
                                   "doc_id long, version long, n_shingles long, class binary, minima binary"), "sketches")
    # The text that stands for a class is found again by its id and its hash.
    sample = F.min(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")).alias("doc"), "version"))
    classes = keep_table(
        sketches.where("n_shingles > 0").groupBy("class")
        .agg(F.min("doc_id").alias("doc_id"), F.first("minima").alias("minima"), sample.alias("sample"))
        .select(F.monotonically_increasing_id().alias("id"), "class", "doc_id", "minima", "sample.doc", "sample.version"), "classes")
    width = 2 * ROWS
    keyed = classes.select("id", F.explode(F.array(
        *(F.xxhash64(F.lit(k), F.substring("minima", 1 + width * k, width)) for k in range(BANDS)))).alias("key"))
    centres = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    buckets = keep_table(keyed.join(centres, "key"), "buckets")
    candidates = keep_table(buckets.select("id").distinct(), "candidates")
    chosen = classes.select("id", "doc", "version").join(candidates, "id")
    sets = keep_table(texts.join(chosen, ["doc", "version"]).select("id", "text")
                      .mapInPandas(_shingles, "id long, shingles array<long>").dropDuplicates(["id"]), "shingles")

    proposed = keep_table(_likeliest_centres(buckets, classes), "proposed")
    alone = proposed.select("component").distinct().withColumn("id", F.col("component"))
    links = keep_table(_confirm(proposed, alone, sets, percent), "links")

    def label(links: DataFrame) -> DataFrame:
        return keep_table(candidates.join(connected_components(links), "id", "left").select(
            "id", F.coalesce("component", "id").alias("component")), "components")

    labelled = label(links)
    members = buckets.join(labelled, "id")
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = keep_table(members.join(mixed.select("key"), "key", "left_semi").select("id", "component").distinct(), "apart")
    early = keep_table(_early_shingles(apart, sets, percent), "early-shingles")
    # Parts of large components find together first, so that nobody is compared with each of them.
    for largest_only in (True, False):
        proposed = keep_table(_meetings(early, labelled, largest_only), "meetings")
        labelled = label(labelled.union(_confirm(proposed, labelled, sets, percent)))

    named = classes.join(labelled, "id", "left").select("class", "doc_id", F.coalesce("component", "id").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    same_class = named.join(names, "component").select("class", "component_id")
    return (sketches.join(same_class, "class", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_corpus(spark, folder))
