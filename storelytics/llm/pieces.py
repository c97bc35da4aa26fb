"""SentencePiece BPE over a corpus, by merging all new words of a batch at once.

No piece continues behind a word into the space that follows, so words are
encoded apart, and each only once in a while by a Python worker.  The symbols of all
words to encode lie in one flat array.  A round looks up every pair of neighbours,
finds the best pair of each word (the leftmost of equals), merges these pairs in
all words together and closes the gaps, until no word has a pair left.

Symbols that no piece holds side by side never merge.  Long words, such as text in
scripts without spaces, are cut there first.  What stays long after that is merged
by a queue of pairs instead of rounds, in time that does not grow with its square.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelytics.llm.tables import prepare_workers, read_corpus, texts_of

SPACE = "▁"
# Words longer than this are cut, and merged by a queue if they stay longer.
LONG_WORD = 48
# Words whose ids a worker keeps, and text that is encoded together.
_WORDS_KEPT, _TOGETHER = 200_000, 1 << 20
_NONE = np.iinfo(np.int64).max


def read_model(folder: str | None = None) -> bytes:
    """The model file from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def piece_bytes(model: bytes) -> list[bytes]:
    """The text that each id stands for, in UTF-8; marks stand for nothing."""
    table = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(table.id_to_piece(k)[1:-1], 16)]) if table.is_byte(k)
            else b"" if table.is_control(k) or table.is_unknown(k)
            else table.id_to_piece(k).replace(SPACE, " ").encode() for k in range(table.get_piece_size())]


def decode_ids(ids: np.ndarray, of_piece: list[bytes]) -> str:
    """The text that the ids stand for, without the added first space."""
    return b"".join(map(of_piece.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


class PieceEncoder:
    """Ids of texts under a BPE model with byte fallback, an added first space and no other normalisation."""

    def __init__(self, model: bytes):
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = table.get_piece_size()
        names = [table.id_to_piece(k) for k in range(size)]
        special = {k for k in range(size) if table.is_control(k) or table.is_unknown(k) or table.is_byte(k)}
        pieces = {names[k]: k for k in range(size) if k not in special}
        if any(SPACE in name.lstrip(SPACE) for name in pieces):
            raise ValueError("the model has pieces that reach across words")
        self.byte_ids = {int(names[k][1:-1], 16): k for k in special if table.is_byte(k)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte fallback")
        self.size = size

        # Symbols are pieces and single characters; those that are no piece get numbers above all ids.
        symbols = dict(pieces)
        for name in pieces:
            for char in name:
                symbols.setdefault(char, size + len(symbols))
        # The symbol of every code point; characters that are in no piece get numbers above all others.
        self.unlisted = 2 * size + len(symbols)
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + self.unlisted
        for char, k in symbols.items():
            if len(char) == 1:
                self.symbol_of[ord(char)] = k
        self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE)]
        self.unmerged = {k: char for char, k in symbols.items() if k >= size}
        # Better scores come first; pieces of one score share a rank.
        scores = sorted({table.get_score(k) for k in pieces.values()}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(scores)}
        merges = {}
        for name, k in pieces.items():
            for cut in range(1, len(name)):
                left, right = symbols.get(name[:cut]), symbols.get(name[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = (rank_of[table.get_score(k)], k)
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64).T
        side_by_side = {name[k:k + 2] for name in pieces for k in range(len(name) - 1)}
        self.side_by_side = np.array(sorted(ord(a) << 32 | ord(b) for a, b in side_by_side), np.int64)
        lone = "" if any("\n" in pair for pair in side_by_side) else "\n"
        self.words = re.compile(rf" *[^ {lone}]+| +" + (r"|\n" if lone else ""))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; an empty text has none."""
        parts = [self.words.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.known) > _WORDS_KEPT:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, self._encode_words(new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in parts]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        coded = self._merge_rounds([word if len(word) <= LONG_WORD else "" for word in words])
        for k, word in enumerate(words):
            if len(word) > LONG_WORD:
                parts = self._cut(word)
                ids = self._merge_rounds([part if len(part) <= LONG_WORD else "" for part in parts])
                coded[k] = b"".join(short or self._merge_queue(part) for short, part in zip(ids, parts))
        return coded

    def _cut(self, word: str) -> list[str]:
        """The word, cut between characters that no piece holds side by side."""
        codes = _code_points(word.replace(" ", SPACE)).astype(np.int64)
        apart = np.flatnonzero(~np.isin(codes[:-1] << 32 | codes[1:], self.side_by_side)) + 1
        return [word[start:stop] for start, stop in zip([0, *apart.tolist()], [*apart.tolist(), len(word)])]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; the rank is ``_NONE`` where they do not merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE), self.merged[at]

    def _merge_rounds(self, words: list[str]) -> list[bytes]:
        """The ids of each word; all words merge their best pair in the same round."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol_of[_code_points("".join(words))]
        word = np.repeat(np.arange(len(words)), lengths)
        # Rank and piece of each symbol together with the next one of its word.
        rank, piece = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        rank[:-1], piece[:-1] = self._look_up(symbols[:-1], symbols[1:])
        rank[:-1][word[:-1] != word[1:]] = _NONE
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            # Rank and place in one number: the least is the best pair, the leftmost of equals.
            best = np.minimum.reduceat(np.where(rank == _NONE, _NONE, rank << 32 | np.arange(len(rank))), starts)
            merges = best != _NONE
            left = best[merges] & 0xFFFFFFFF
            symbols[left] = piece[left]
            # Words without a pair are finished and leave the arrays, as do the right halves of merged pairs.
            keep = np.repeat(merges, sizes)
            done.append((symbols[~keep], word[~keep]))
            keep[left + 1] = False
            changed = (np.cumsum(keep) - 1)[left]
            symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
            # Only the merged symbols and the ones before them have new neighbours.
            changed = np.r_[changed, np.maximum(changed - 1, 0)]
            rank[changed] = _NONE
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], piece[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        if not done:
            return [b""] * len(words)
        symbols, word = map(np.concatenate, zip(*done))
        place = np.argsort(word, kind="stable")
        symbols, word = self._spell_out(symbols[place], word[place])
        stops = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        flat = symbols.astype("<i4").tobytes()
        return [flat[start:stop] for start, stop in zip([0, *stops], stops)]

    def _spell_out(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the ids of their bytes."""
        odd = symbols >= self.size
        if not odd.any():
            return symbols, word
        spelled = [[self.byte_ids[byte] for byte in (self.unmerged.get(s) or chr(s - self.unlisted)).encode()]
                   for s in symbols[odd].tolist()]
        count = np.ones(len(symbols), np.int64)
        count[odd] = [len(ids) for ids in spelled]
        symbols, word = np.repeat(symbols, count), np.repeat(word, count)
        symbols[np.repeat(odd, count)] = [k for ids in spelled for k in ids]
        return symbols, word

    def _merge_queue(self, text: str) -> bytes:
        """The ids of one very long word, best pair first by a queue."""
        symbols = self.symbol_of[_code_points(text)].tolist()
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))

        def pair(left: int) -> list[tuple]:
            """The merge of the symbol at ``left`` with the next one, if there is any."""
            if left < 0 or (right := after[left]) == end:
                return []
            key = symbols[left] << 32 | symbols[right]
            return [(self.merges[key][0], left, right, key)] if key in self.merges else []

        queue = [entry for k in range(end) for entry in pair(k)]
        heapq.heapify(queue)
        while queue:
            _, left, right, key = heapq.heappop(queue)
            if after[left] != right or symbols[left] << 32 | symbols[right] != key:
                continue  # one of the two has merged since
            symbols[left], symbols[right] = self.merges[key][1], -1
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            for entry in pair(before[left]) + pair(left):
                heapq.heappush(queue, entry)
        left = np.array([symbol for symbol in symbols if symbol >= 0], np.int64)
        return self._spell_out(left, np.zeros(len(left), np.int64))[0].astype("<i4").tobytes()


@functools.lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """The model's encoder, which a Python worker keeps for its next tasks."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, without begin and end marks.

    Null and empty texts have no ids.  Rows that repeat or lack a ``doc_id`` are
    encoded like any other; other columns have no effect.  An empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            texts, start, length = batch.column("text").to_pylist(), 0, 0
            # Parts of bounded length, unless a single text is longer.
            for stop, text in enumerate(texts, 1):
                length += len(text)
                if length > _TOGETHER or stop == len(texts):
                    ids = encoder.encode(texts[start:stop])
                    offsets = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, stop - start),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])
                    start, length = stop, 0

    prepare_workers(docs.sparkSession)
    return texts_of(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its ``ids`` stand for, null without ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_piece = piece_bytes(model)
        for batch in batches:
            texts = [decode_ids(ids.values.to_numpy(), of_piece) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    prepare_workers(encoded.sparkSession)
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of all ``documents`` and of the texts that decoding them gives back."""
    model = read_model()
    coded = decode_pieces(encode_pieces(read_corpus(spark, folder), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
