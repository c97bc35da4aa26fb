"""Byte-level BPE over a corpus: every distinct word is encoded once.

Blocks of neighbouring documents send their distinct words out by word hash.
There each word is encoded once, whatever number of blocks asked for it, and
its ids go back to those blocks, which put them in the order of the text.  Words
travel as compressed lists, so the shuffle grows with the distinct words of the
blocks and not with every occurrence.  Blocks are cut from the rows as they come,
whatever their ids, and none exceeds a fixed size unless a single text does.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelytics.llm.tables import prepare_workers, read_corpus, texts_of
from storelytics.llm.units import read_ranks, unit_encoder, units

# Neighbouring documents that are put together in one place, at most, and the length of their texts.
BLOCK_DOCUMENTS, BLOCK_CHARACTERS = 2048, 1 << 24
# Words whose ids a task keeps for the next block that asks.
WORDS_KEPT = 500_000
# Stands between words; no UTF-8 text holds it.
_BETWEEN = b"\xff"
# Lists and texts are compressed well, as they are all that the shuffle carries.
_LEVEL = 9


def _pack_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of documents under keys of their own; together texts compress better than one by one."""
    pack = zstandard.ZstdCompressor(_LEVEL).compress
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        begins, length = [0], 0
        for k, n in enumerate(batch["text"].str.len().tolist()):
            if k - begins[-1] == BLOCK_DOCUMENTS or (k > begins[-1] and length + n > BLOCK_CHARACTERS):
                begins.append(k)
                length = 0
            length += n
        rows = []
        for begin, end in zip(begins, [*begins[1:], len(batch)]):
            docs = batch.iloc[begin:end]
            packed = pack(pickle.dumps((docs["doc_id"].tolist(), docs["text"].tolist())))
            # The key depends on the content: should a lost task deal its rows differently, no answer can go astray.
            rows.append((xxhash.xxh3_64_intdigest(packed, number) - (1 << 63), packed))
            number += 1
        yield pd.DataFrame(rows, columns=["block", "documents"])


def _word_lists(texts: list[str], buckets: int) -> dict[int, list[str]]:
    """The distinct words of a block by word hash, in a fixed order."""
    lists: dict[int, list[str]] = {}
    for word in sorted(set().union(*map(units, texts))):
        lists.setdefault(zlib.crc32(word.encode()) % buckets, []).append(word)
    return lists


def _ask(buckets: int):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The word lists of each block."""
        pack, unpack = zstandard.ZstdCompressor(_LEVEL).compress, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for block, packed in zip(batch["block"], batch["documents"]):
                rows = [(block, bucket, pack(_BETWEEN.join(word.encode() for word in words)))
                        for bucket, words in _word_lists(pickle.loads(unpack(packed))[1], buckets).items()]
                yield pd.DataFrame(rows, columns=["block", "bucket", "words"])
    return ask


def _answer(ranks: dict[bytes, int]):
    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The token ids of every asked word; a word met again is not encoded again."""
        encode = unit_encoder(ranks)
        pack, unpack = zstandard.ZstdCompressor(_LEVEL).compress, zstandard.ZstdDecompressor().decompress
        known: dict[bytes, bytes] = {}
        for batch in batches:
            answers = []
            for packed in batch["words"]:
                words = unpack(packed).split(_BETWEEN)
                if len(known) > WORDS_KEPT:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode(word.decode()), "<i4").tobytes()
                ids = [known[word] for word in words]
                answers.append(pack(np.array([len(i) for i in ids], "<i4").tobytes() + b"".join(ids)))
            yield pd.DataFrame({"block": batch["block"], "bucket": batch["bucket"], "ids": answers})
    return answer


def _assemble(buckets: int, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The ids of each document of a block, in the order of its words."""
    unpack = zstandard.ZstdDecompressor().decompress
    doc_ids, texts = pickle.loads(unpack(docs["documents"].iloc[0]))
    lists = _word_lists(texts, buckets)
    known: dict[str, bytes] = {}
    for bucket, packed in zip(answers["bucket"], answers["ids"]):
        words, ids = lists[bucket], unpack(packed)
        stops = 4 * len(words) + np.cumsum(np.frombuffer(ids, "<i4", len(words)))
        start = 4 * len(words)
        for word, stop in zip(words, stops.tolist()):
            known[word] = ids[start:stop]
            start = stop
    coded = [np.frombuffer(b"".join(map(known.__getitem__, units(text))), "<i4") for text in texts]
    return pd.DataFrame({"doc_id": doc_ids, "ids": coded})


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, equal to encoding each text by itself.

    Null and empty texts have no ids.  Rows that repeat or lack a ``doc_id`` are
    encoded like any other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt once: the search for words and the final step read the same shuffled blocks.
    texts = texts_of(docs).withColumn("doc_id", F.col("doc_id").cast("string"))
    blocks = texts.mapInPandas(_pack_blocks, "block long, documents binary").repartition(buckets, "block")
    asked = blocks.mapInPandas(_ask(buckets), "block long, bucket int, words binary").repartition(buckets, "bucket")
    answers = asked.mapInPandas(_answer(ranks), "block long, bucket int, ids binary")

    def assemble(key, documents: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        return _assemble(buckets, documents, answered)

    coded = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(assemble, "doc_id string, ids array<int>")
    return coded.withColumn("doc_id", F.col("doc_id").cast("long"))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes its ``ids`` stand for.

    Every id is looked up in the table of token bytes, which is as small as the
    vocabulary and goes to each worker.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        for batch in batches:
            decoded = [b"".join(map(table.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else None
                       for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    prepare_workers(encoded.sparkSession)
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of all ``documents`` and of the bytes that decoding them gives back."""
    ranks = read_ranks()
    coded = decode_documents(encode_documents(read_corpus(spark, folder), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
