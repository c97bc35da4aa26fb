"""Removing long repeated substrings by prefix-free parsing.

A rolling hash triggers phrase borders from the text alone, so equal passages are
cut alike wherever they stand.  A phrase covers a run of start positions
together with the whole strings that begin there.  Phrases that occur again are
repeated as a whole and need no closer look.  The distinct phrases that share
only a part form a dictionary; its suffix array, sorted to the length of a match,
puts equal strings next to each other.  The parse, which is the list of places of
every phrase, carries what was found back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelytics.llm.tables import edit_texts, keep_table, map_rows, prepare_workers, read_corpus, text_keys, texts_of

MATCH_BYTES = 200
# Bytes that the rolling hash covers.
TRIGGER_BYTES = 32
# Start positions parsed at once, and dictionary bytes sorted at once.
PIECE_BYTES, SORTED_BYTES = 1 << 19, 1 << 21

PHRASES = "dealt long, phrase long, doc long, version long, begin long, stop long, known boolean"
PLACES = "anchor long, doc long, version long, begin long, stop long, known boolean"
STRINGS = "anchor long, string long, doc long, version long, begin long, stop long, known boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - width + done], values[width - done:]) if width > done else values


def _triggers(data: np.ndarray, match: int) -> np.ndarray:
    """For each start position the place in its string where the rolling hash is least."""
    value = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)[data]
    width = 1
    while width < TRIGGER_BYTES:
        value = value[:-width] * np.uint32(0x9E3779B1 + 2 * width) + value[width:]
        value ^= value >> np.uint32(15)
        width *= 2
    placed = (value.astype(np.uint64) << np.uint64(32)) | np.arange(len(value), dtype=np.uint64)
    return (_sliding_minimum(placed, match - TRIGGER_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def parse(data: bytes, match: int = MATCH_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Phrases of a text: ``(anchor, phrase, begin, stop)``.

    ``begin`` to ``stop`` are the start positions, ``phrase`` the hash of all bytes
    their strings cover, and ``anchor`` the hash of the bytes that all of them
    share.  Equal strings always lie in phrases of the same anchor.
    """
    # Strings with an early trigger share what follows it, the others what precedes it.
    near = (match - TRIGGER_BYTES + 1) // 2
    digest = xxhash.xxh3_64_intdigest
    for first in range(0, len(data) - match + 1, PIECE_BYTES):
        piece = data[first:first + PIECE_BYTES + match - 1]
        trigger = _triggers(np.frombuffer(piece, np.uint8), match)
        late = trigger - np.arange(len(trigger)) > near
        borders = np.flatnonzero((trigger[1:] != trigger[:-1]) | (late[1:] != late[:-1])) + 1
        begins = np.r_[0, borders]
        for begin, stop, at, after in zip(begins.tolist(), [*borders.tolist(), len(trigger)],
                                          trigger[begins].tolist(), late[begins].tolist()):
            shared = piece[at - near - 1:at + TRIGGER_BYTES] if after else piece[at:at + match - near]
            yield digest(shared), digest(piece[begin:stop + match - 1]), first + begin, first + stop


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _parse_documents(match: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, version, text in zip(batch["doc"], batch["version"], batch["text"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(*phrase, doc, version) for phrase in parse(data, match)]
            if not rows:
                continue
            anchor, phrase, begin, stop, doc, version = zip(*rows)
            out = pd.DataFrame({"dealt": _signed(anchor), "phrase": _signed(phrase), "doc": doc, "version": version,
                                "begin": begin, "stop": stop})
            # Of copies within the batch one goes to be compared; the others are known to be
            # repeated and go anywhere, so a frequent passage does not fill one partition.
            out["known"] = out.duplicated(["dealt", "phrase"], keep=False)
            spare = out.duplicated(["dealt", "phrase"])
            out.loc[spare, "dealt"], out.loc[spare, "phrase"] = out["doc"][spare], 0
            yield out
    return run


def _compare_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop phrases whose anchor stands nowhere else; tell repeated phrases from those to look into."""
    parts = list(batches)
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    rows["anchor"] = 0
    spare = rows["phrase"] == 0
    yield rows.loc[spare, ["anchor", "doc", "version", "begin", "stop", "known"]]
    rows = rows[~spare].sort_values(["dealt", "phrase"], ignore_index=True)
    anchor, phrase = rows["dealt"].to_numpy(), rows["phrase"].to_numpy()
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new_phrase = new_anchor | np.r_[True, phrase[1:] != phrase[:-1]]
    copies = np.bincount(np.cumsum(new_phrase) - 1)[np.cumsum(new_phrase) - 1]
    phrases = np.bincount(np.cumsum(new_anchor) - 1, new_phrase)[np.cumsum(new_anchor) - 1]
    rows["known"] |= copies > 1
    # One copy of each phrase joins the dictionary when its anchor has several phrases.
    entry = new_phrase & (phrases > 1)
    rows["anchor"] = np.where(entry, np.where(anchor == 0, 1, anchor), 0)
    yield rows.loc[rows["known"] | entry, ["anchor", "doc", "version", "begin", "stop", "known"]]


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix among all, comparing ``length`` bytes; equal strings have equal ranks.

    Prefix doubling: ranks by 2n bytes follow from pairs of ranks by n bytes.
    """
    padded = np.r_[data.astype(np.int64) + 1, np.zeros(length, np.int64)]
    ranks, width = padded[:len(data)], 1
    while width < length:
        step = min(width, length - width)
        following = np.r_[ranks[step:], np.full(step, -1)] + 1
        pairs = ranks * (int(ranks.max()) + 2) + following
        ranks = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        width += step
    return ranks


def _repeated_starts(phrases: list[bytes], match: int) -> list[np.ndarray]:
    """For each phrase, which of its strings stand in another place of the dictionary."""
    ranks = suffix_ranks(np.frombuffer(b"".join(phrases), np.uint8), match)
    stops = np.cumsum([len(p) for p in phrases])
    starts = [ranks[stop - len(p):stop - match + 1] for p, stop in zip(phrases, stops)]
    times = np.bincount(np.concatenate(starts))
    return [times[s] > 1 for s in starts]


def _search_dictionary(match: int):
    def spans(rows: list[tuple]) -> pd.DataFrame:
        phrases = [row[4] for row in rows]
        out = []
        for (_, doc, version, begin, _), found in zip(rows, _repeated_starts(phrases, match)):
            edges = np.flatnonzero(np.diff(np.r_[0, found.astype(np.int8), 0]))
            out += [(doc, version, begin + a, begin + b) for a, b in edges.reshape(-1, 2).tolist()]
        return pd.DataFrame(out, columns=["doc", "version", "begin", "stop"], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by anchor; whole anchors are searched together, up to a size."""
        held, size, group = [], 0, 0  # group: where the last anchor's rows begin
        for batch in batches:
            for row in batch[["anchor", "doc", "version", "begin", "bytes"]].itertuples(index=False, name=None):
                if held and row[0] != held[-1][0]:
                    if size > SORTED_BYTES:
                        if group:
                            yield spans(held[:group])
                        yield spans(held[group:])
                        held, size = [], 0
                    group = len(held)
                held.append(row)
                size += len(row[4])
        if group:
            yield spans(held[:group])
        if held:
            yield spans(held[group:])
    return run


def _single_strings(match: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The strings of the phrases one by one, each with its hash.

        Of copies within the batch one goes to be compared; the others are known to be
        repeated and go anywhere, as spans, so a frequent string does not fill one partition.
        """
        for batch in batches:
            n = batch["bytes"].str.len().to_numpy(np.int64) - match + 1
            phrase = np.repeat(np.arange(len(batch)), n)
            out = batch[["anchor", "doc", "version", "begin"]].iloc[phrase].reset_index(drop=True)
            out["begin"] += np.arange(len(out)) - np.repeat(np.cumsum(n) - n, n)
            out["stop"] = out["begin"] + 1
            out["string"] = _signed([xxhash.xxh3_64_intdigest(p[i:i + match])
                                     for p, starts in zip(batch["bytes"], n) for i in range(starts)])
            out["known"] = out.duplicated(["anchor", "string"], keep=False)
            spare = out.duplicated(["anchor", "string"]).to_numpy()
            yield out[~spare]
            goes_on = spare[1:] & spare[:-1] & (phrase[1:] == phrase[:-1])
            spans = out[spare & ~np.r_[False, goes_on]].copy()
            spans["stop"] = out["stop"].to_numpy()[spare & ~np.r_[goes_on, False]]
            spans["anchor"], spans["string"] = spans["version"], spans["begin"]
            yield spans
    return run


def _repeated_in_large(dictionary: DataFrame, match: int) -> DataFrame:
    """Repeated strings of anchors with too many phrases for one task: counted by hash, all over the cluster."""
    strings = dictionary.mapInPandas(_single_strings(match), STRINGS)
    times = F.count(F.lit(1)).over(Window.partitionBy("anchor", "string"))
    return (strings.withColumn("times", times).where("known or times > 1")
            .select("doc", "version", "begin", "stop"))


def _runs(spans: list[tuple[int, int]], match: int) -> list[list[int]]:
    """Maximal runs of bytes covered by the strings that start in the spans."""
    runs: list[list[int]] = []
    for begin, stop in sorted(spans):
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop + match - 1)
        else:
            runs.append([begin, stop + match - 1])
    return runs


def _without(data: bytes, runs: list[list[int]]) -> bytes:
    borders = [0, *(position for run in runs for position in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))


def _cut(match: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(batch["doc_id"], batch["text"], batch["marks"]):
                data = text.encode("utf-8", "surrogatepass")
                runs = _runs([(m["begin"], m["stop"]) for m in marks], match) if marks is not None else []
                kept = _without(data, runs)
                rows.append((doc_id, len(data), len(data) - len(kept), len(runs), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def repeated_starts(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """``doc, version, marks`` of the documents that hold repeated strings.

    ``marks`` lists spans of start positions, in bytes: every string of ``match``
    bytes that starts in one also starts anywhere else, in another document or
    the same.  No string crosses documents.
    """
    if match < TRIGGER_BYTES + 8:
        raise ValueError(f"match must be at least {TRIGGER_BYTES + 8} bytes")
    prepare_workers(docs.sparkSession)
    texts = texts_of(docs).withColumns(text_keys()).select("doc", "version", "text")
    places = keep_table(texts.mapInPandas(_parse_documents(match), PHRASES)
                        .repartition("dealt").mapInPandas(_compare_phrases, PLACES), "places")
    entries = places.where("anchor != 0").drop("known")
    # Rows with equal keys hold equal texts, of which one is enough.
    distinct = texts.dropDuplicates(["doc", "version"])

    def dictionary(entries: DataFrame) -> DataFrame:
        return entries.join(distinct, ["doc", "version"]).select(
            "anchor", "doc", "version", "begin",
            F.substring(F.col("text").cast("binary"), F.col("begin").cast("int") + 1,
                        (F.col("stop") - F.col("begin")).cast("int") + match - 1).alias("bytes"))

    # Few, as each has so many bytes.
    large = keep_table(entries.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("begin") + match - 1).alias("bytes"))
                       .where(F.col("bytes") > SORTED_BYTES).select("anchor"), "large-anchors")
    some_large = not large.isEmpty()
    small = entries.join(F.broadcast(large), "anchor", "left_anti") if some_large else entries
    found = (dictionary(small).repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_search_dictionary(match), "doc long, version long, begin long, stop long"))
    if some_large:
        found = found.union(_repeated_in_large(
            dictionary(entries.join(F.broadcast(large), "anchor", "left_semi")), match))
    # Written out, so that the search's shuffles are gone before the texts are shuffled once more to be cut.
    return keep_table(places.where("known").select("doc", "version", "begin", "stop").union(found)
                      .groupBy("doc", "version").agg(F.collect_list(F.struct("begin", "stop")).alias("marks")), "marks")


def cut_repeats(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    ``kept`` has the UTF-8 bytes of the text without every byte that lies in a
    string of ``match`` bytes (40 or more) which also starts anywhere else;
    strings are judged on the input.  Null and empty texts have no bytes.  Rows
    that repeat or lack a ``doc_id`` are documents like any other.  An empty
    table gives an empty result.
    """
    texts = texts_of(docs).withColumns(text_keys())
    marked = texts.join(repeated_starts(docs, match), ["doc", "version"], "left").select("doc_id", "text", "marks")
    return map_rows(marked, _cut(match), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """``docs`` with all its columns, its texts without the bytes that ``cut_repeats`` removes.

    Characters that lose some of their bytes go as a whole.
    """
    def edit(text: str, marks: list[tuple[int, int]]) -> str:
        return _without(text.encode("utf-8", "surrogatepass"), _runs(marks, match)).decode("utf-8", "ignore")

    return edit_texts(docs, repeated_starts(docs, match), edit)


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that the corpus holds twice."""
    cut = cut_repeats(read_corpus(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
