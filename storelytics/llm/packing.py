"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at
most as many lengths as tokens in a sequence.  So the plan is made from that
small table, whatever the corpus size, and then applied to the pieces in Spark.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm.tables import keep_table, map_rows, prepare_workers, read_corpus, texts_of
from storelytics.llm.units import UnitIds, read_ranks, units
from storelytics.operators.ids import assign_increasing_ids

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Pieces of at least a third of a sequence are large; they are rounded up in this many groups.
LARGE_SHARE, GROUPS = 3, 600

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# --- Planning on the table of lengths ---------------------------------------

def _fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """Counts per size that fill ``capacity`` best, starting from the largest size left."""
    largest = next(k for k, n in enumerate(left) if n)
    room = capacity - sizes[largest]
    # reached[k] has bit t set when sizes before k can fill exactly t tokens.
    reached, used = [1], []
    mask = (1 << (room + 1)) - 1
    for k, size in enumerate(sizes):
        sums, most = reached[-1], min(left[k] - (k == largest), room // size)
        for _ in range(most):
            sums |= (sums << size) & mask
        reached.append(sums)
    total = reached[-1].bit_length() - 1
    counts = defaultdict(int, {largest: 1})
    for k in range(len(sizes) - 1, -1, -1):
        while not reached[k] >> total & 1:
            total -= sizes[k]
            counts[k] += 1
    return dict(counts)


def _configurations(sizes: list[int], left: list[int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Configurations of the rounded sizes and how often each is used, until none is left."""
    while any(left):
        counts = _fullest(sizes, left, capacity)
        times = min(left[k] // n for k, n in counts.items())
        for k, n in counts.items():
            left[k] -= n * times
        yield counts, times


def _take(runs: list[list[int]], n: int) -> list[tuple[int, int]]:
    """Remove the first ``n`` lengths from runs of ``[length, count]``."""
    taken = []
    while n:
        length, count = runs[-1]
        part = min(n, count)
        taken.append((length, part))
        n -= part
        if part == count:
            runs.pop()
        else:
            runs[-1][1] -= part
    return taken


def plan_sequences(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as ``(lengths in order, number of such sequences)``.

    Large lengths are sorted, cut into groups of equal cardinality and rounded
    up to their group's largest.  Configurations of these few sizes are chosen
    fullest first; the actual lengths then take their places, and the small
    pieces go where they fit best.
    """
    large = sorted((length, n) for length, n in lengths.items() if n and length * LARGE_SHARE >= capacity)
    per_group = -(-sum(n for _, n in large) // GROUPS) or 1
    groups, rest = [], [list(run) for run in large]
    while rest:
        groups.append(_take(rest, min(per_group, sum(n for _, n in rest))))
    sizes = [group[0][0] for group in groups]
    members = [[list(run) for run in reversed(group)] for group in groups]
    by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for counts, times in _configurations(sizes, [sum(n for _, n in g) for g in groups], capacity):
        places = [_take(members[k], times) for k, n in counts.items() for _ in range(n)]
        # Cut the run of equal configurations wherever an actual length changes.
        ends = [list(accumulate(n for _, n in place)) for place in places]
        begin = 0
        for end in sorted(set().union(*ends)):
            content = tuple(place[int(np.searchsorted(stops, begin, "right"))][0]
                            for place, stops in zip(places, ends))
            by_gap[capacity - sum(content)].append((content, end - begin))
            begin = end
    for length, n in sorted(((k, n) for k, n in lengths.items() if n and k * LARGE_SHARE < capacity), reverse=True):
        while n:
            gap = min((g for g, runs in by_gap.items() if g >= length and runs), default=capacity)
            each = gap // length
            if gap == capacity and not by_gap.get(gap):
                by_gap[gap].append(((), -(-n // each)))
            content, times = by_gap[gap].pop()
            filled = min(times, n // each)
            if filled:
                by_gap[gap - each * length].append((content + (length,) * each, filled))
            elif times:
                each, filled = n, 1
                by_gap[gap - n * length].append((content + (length,) * n, 1))
            n -= each * filled
            if times > filled:
                by_gap[gap].append((content, times - filled))
    return [run for gap in sorted(by_gap) for run in by_gap[gap] if run[0]]


# --- Tokens and pieces --------------------------------------------------------

def _piece_maker(ranks: dict[bytes, int], capacity: int):
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = UnitIds(ranks), np.uint32(SEPARATOR_ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join(map(known.__getitem__, units(text))) + end
                n = len(ids) // 4
                # Only the first piece may be shorter than a sequence.
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return make


def _placer(plan: list[tuple[tuple[int, ...], int]], lengths: dict[int, int]):
    """Gives the k-th piece of each length its sequence and its place there."""
    slots, sequence = defaultdict(list), 0
    taken = dict(zip(sorted(lengths), accumulate((lengths[k] for k in sorted(lengths)), initial=0)))
    for content, times in plan:
        offset = 0
        for length in content:
            slots["from"].append(taken[length])
            slots["sequence"].append(sequence)
            slots["offset"].append(offset)
            taken[length] += times
            offset += length
        sequence += times
    order = np.argsort(slots["from"])
    begin, first, offset = (np.array(slots[k], np.int64)[order] for k in ("from", "sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            position = batch.pop("position").to_numpy() - 1
            slot = np.searchsorted(begin, position, "right") - 1
            yield batch.assign(sequence_id=first[slot] + position - begin[slot], offset=offset[slot])
    return place


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and a closing id 0; one longer than a sequence
    is cut, and only its first piece may be shorter than a sequence.  Null and
    empty texts are that closing id alone.  Rows that repeat or lack a
    ``doc_id`` are packed like any other.  An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    pieces = keep_table(map_rows(texts_of(docs), _piece_maker(ranks, capacity), PIECES), "pieces")
    # At most one row per possible length.
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    placed = f"{PIECES}, sequence_id long, offset long"
    if not lengths:
        return docs.sparkSession.createDataFrame([], placed)
    ranked = assign_increasing_ids(pieces, ["length", "doc_id", "piece"], 0, "position")
    return map_rows(ranked, _placer(plan_sequences(lengths, capacity), lengths), placed)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, folder), read_ranks())
