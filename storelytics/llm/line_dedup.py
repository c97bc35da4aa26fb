"""Deleting repeated runs of lines, found by winnowing over line hashes.

A window is a shortest run of lines with at least ``min_words`` words.  The least
line hash of each window is its fingerprint, so any repeated run of that many
words leaves the same fingerprint in all its places.  Fingerprints that stand in
one place only rule their windows out; the others are joined on the whole window.
The repeated windows of a match overlap or touch, so together they cover all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm.tables import edit_texts, keep_table, prepare_workers, read_corpus, text_keys, texts_of

MIN_WORDS = 50

WINDOWS = "fingerprint long, place long, window long, doc long, version long, first long, last long"


def windows(text: str, min_words: int) -> set[tuple[int, int, int, int, int]]:
    """``(fingerprint, its line, window hash, first line, last line)`` of every window.

    Lines are compared without the white space around them, and lines without
    words count for nothing.  Windows are shortest seen from their first or from
    their last line; together those within a run cover all of it.
    """
    lines = [(k, line) for k, raw in enumerate(text.split("\n")) if (line := raw.strip())]
    if not lines:
        return set()
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for _, line in lines], np.uint64)
    before = np.array(list(accumulate((len(line.split()) for _, line in lines), initial=0)))
    place = np.arange(len(lines))
    ends = np.searchsorted(before, before[:-1] + min_words, "left") - 1
    begins = np.searchsorted(before, before[1:] - min_words, "right") - 1
    found = set()
    for begin, end in {*zip(place[ends < len(lines)], ends[ends < len(lines)]), *zip(begins[begins >= 0], place[begins >= 0])}:
        run = hashes[begin:end + 1]
        least = int(run.argmin())
        found.add((int(run[least].view(np.int64)), lines[begin + least][0],
                   int(np.uint64(xxhash.xxh3_64_intdigest(run.tobytes())).view(np.int64)), lines[begin][0], lines[end][0]))
    return found


def _find_windows(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(fingerprint, place, window, doc, version, first, last)
                    for doc, version, text in zip(batch["doc"], batch["version"], batch["text"])
                    for fingerprint, place, window, first, last in windows(text, min_words)]
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in WINDOWS.split(", ")], dtype="int64")
    return run


def _delete_lines(text: str, runs: list[tuple[int, int]]) -> str:
    gone = {k for first, last in runs for k in range(first, last + 1)}
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all its columns, its texts without later repeats of lines.

    A line goes when it lies in a run of lines with ``min_words`` words or more
    that also stands earlier: in a document with a smaller ``doc_id``, or further
    up in the same one.  The first copy always stays, and so does every shorter
    repeat.  Null and empty texts stay as they are.  Rows without a
    ``doc_id`` come first.  Different texts that share or lack a ``doc_id`` are
    documents of their own, in a fixed order; equal ones count as one document.
    An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = texts_of(docs).withColumns(text_keys())
    found = keep_table(texts.select("doc", "version", "text").mapInPandas(_find_windows(min_words), WINDOWS), "windows")
    spot = F.struct("doc", "version", "place")
    shared = (found.groupBy("fingerprint").agg(F.min(spot).alias("least"), F.max(spot).alias("most"))
              .where("least < most").select("fingerprint"))
    candidates = found.join(shared, "fingerprint").select("window", "doc", "version", "first", "last")
    where = F.struct("doc", "version", "first", "last")
    origins = (candidates.groupBy("window").agg(F.min(where).alias("origin"), F.max(where).alias("latest"))
               .where("origin < latest").select("window", "origin"))
    # Within one document a repeat may overlap its first copy, which stays whole.
    same = (F.col("doc") == F.col("origin.doc")) & (F.col("version") == F.col("origin.version"))
    first = F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    runs = (candidates.join(origins, "window").where(where > F.col("origin"))
            .select("doc", "version", first.alias("first"), "last").where("first <= last").distinct()
            .groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("marks")))
    return edit_texts(docs, runs, _delete_lines)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without later repeats of runs of 50 words or more."""
    return delete_repeated_lines(read_corpus(spark, folder))
