"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic when at least one of its sentences is.  Every sentence gets
a probability from its words, and noisy-or combines them: the document is clean
only if every sentence is.  What a sentence without any clue would get counts
once for the whole document, so length alone makes no text toxic.  Training fits
the sentence model through that combination to document labels, so the model
also tells which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm.tables import keep_table, map_rows, prepare_workers, read_corpus, texts_of

# Labelled documents that the model is fitted on, at most; their number also limits how many clues can be significant.
TRAINING_DOCUMENTS = 40_000
# Likelihood ratio from which a clue's lean towards toxic documents is no accident among many thousand clues.
SIGNIFICANT = 20
# Times a clue must be more frequent in toxic documents than in all.
LEANING = 2.5
# A clue is a whole word or the beginning of one, marked with *.
_PREFIXES = range(4, 10)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_AROUND_WORDS = ".,;:!?\"'()[]{}#*$%&|<>-_"
_WORDS_KEPT = 500_000


TRAINING_ARRAYS = ["toxic", "n_sentences", "doc", "sizes", "clues"]


def clues(word: str) -> list[str]:
    """The word in lower case without punctuation around it, and its beginnings."""
    word = word.strip(_AROUND_WORDS).lower()
    return [word, *(word[:n] + "*" for n in _PREFIXES if n <= len(word))] if len(word) > 2 else []


def sentences(text: str) -> list[str]:
    return [s for s in _SENTENCE_END.split(text) if s.strip()]


def _count_clues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold a clue, summed per batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w.strip(_AROUND_WORDS).lower() for w in text.split()}
            counts[toxic].update({clue for word in words for clue in clues(word)})
        # A clue that no toxic document of the batch holds may still be in another batch's.
        names = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"clue": names, "clean": [counts[0][c] for c in names], "toxic": [counts[1][c] for c in names]})


def _sentences_with(chosen: dict[str, int]):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Arrays over the documents of a batch, its sentences that hold clues, and their clues."""
        for batch in batches:
            counts, doc, sizes, held = [], [], [], []
            for k, text in enumerate(batch["text"]):
                parts = sentences(text)
                counts.append(len(parts))
                for part in parts:
                    if here := {chosen[c] for w in part.split() for c in clues(w) if c in chosen}:
                        doc.append(k)
                        sizes.append(len(here))
                        held += sorted(here)
            arrays = (batch["toxic"], counts, doc, sizes, held)
            yield pd.DataFrame([[np.array(a, np.int32).tobytes() for a in arrays]], columns=TRAINING_ARRAYS)
    return find


def fit_noisy_or(toxic: np.ndarray, n_sentences: np.ndarray, doc: np.ndarray, sizes: np.ndarray, clue: np.ndarray,
                 start: np.ndarray, rounds: int = 300, pull: float = 1e-4) -> tuple[float, np.ndarray]:
    """Bias and clue weights that maximise the documents' noisy-or likelihood.

    ``doc`` and ``sizes`` have the document and the number of clues of each
    sentence with any, ``clue`` their clues one after the other.  The bias
    counts once for a document with sentences, however many, and a sentence with
    clues adds what they raise it by.  ``start`` has the clues' first weights,
    and ``pull`` holds rare clues near them.
    """
    sentence = np.repeat(np.arange(len(doc)), sizes)
    # Each sentence with clues brings the bias along; all but one of these are taken out again.
    plain = (n_sentences > 0) - np.bincount(doc, minlength=len(toxic))
    theta = np.r_[-6.0, start]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = theta[0] + np.bincount(sentence, theta[1 + clue], len(doc))
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-theta[0]))
        clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic)) + plain * np.log1p(-p0)
        # Slope of the loss by each sentence's z: p for clean documents, -p * clean / toxic for toxic ones.
        slope = np.where(toxic == 1, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), 1.0)
        by_sentence = slope[doc] * p
        gradient = np.r_[by_sentence.sum() + (slope * plain).sum() * p0,
                         np.bincount(clue, by_sentence[sentence], len(start))] / len(toxic)
        gradient[1:] += pull * (theta[1:] - start)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        theta[1:] = np.maximum(theta[1:], 0)
    return float(theta[0]), theta[1:]


def train(labelled: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit on ``text`` and ``toxic`` (0 or 1): the bias and the weight of every clue that has one.

    The rows are few enough for one machine, see ``labelled_texts``.  Without a toxic or a clean row, nothing can be told apart: the bias is then
    the share of toxic rows and no clue has a weight.
    """
    prepare_workers(labelled.sparkSession)
    total, positive = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not positive or positive == total:
        return (20.0 if positive else -20.0), {}
    labelled = keep_table(labelled, "labelled")
    lean = F.col("toxic") / (F.col("toxic") + F.col("clean")) / (positive / total)
    odds = F.log((F.col("toxic") + 0.5) / (positive + 1)) - F.log((F.col("clean") + 0.5) / (total - positive + 1))
    counted = (labelled.mapInPandas(_count_clues, "clue string, clean long, toxic long")
               .groupBy("clue").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .withColumn("ratio", 2 * F.col("toxic") * F.log(lean)).where(F.col("ratio") > SIGNIFICANT).where(lean > LEANING)
               .withColumn("odds", odds).orderBy(F.desc("ratio"), "clue").collect())
    chosen = {row["clue"]: k for k, row in enumerate(counted)}
    batches = labelled.mapInPandas(_sentences_with(chosen), ", ".join(f"{name} binary" for name in TRAINING_ARRAYS)).collect()
    arrays = {name: [np.frombuffer(row[name], np.int32) for row in batches] for name in TRAINING_ARRAYS}
    before = np.cumsum([0, *map(len, arrays["toxic"])])
    arrays["doc"] = [doc + first for doc, first in zip(arrays["doc"], before)]
    bias, weights = fit_noisy_or(*map(np.concatenate, arrays.values()), np.array([r["odds"] / 2 for r in counted]))
    return bias, {clue: float(weights[k]) for clue, k in chosen.items() if weights[k] > 1e-3}


class _WordWeights(dict):
    """Sum of the clue weights of a word, computed when first asked for."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        value = self[word] = sum(self.weights.get(clue, 0.0) for clue in clues(word))
        return value


def _judge(text: str, bias: float, of_word: _WordWeights) -> tuple[float, str | None]:
    """The score of a text and its likeliest sentence."""
    parts = sentences(text)
    if not parts:
        return 0.0, None
    base = np.logaddexp(0, bias)
    clean, most, sentence = -base, 0.0, parts[0]
    for part in parts:
        if words := {w for w in part.split() if of_word[w]}:
            # A clue counts once in a sentence, as in training.
            raised = sum(of_word.weights.get(c, 0.0) for c in {c for w in words for c in clues(w)})
            clean -= np.logaddexp(0, bias + raised) - base
            if raised > most:
                most, sentence = raised, part
    return float(-np.expm1(clean)), sentence


def _scorer(bias: float, weights: dict[str, float]):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = _WordWeights(weights)
        for batch in batches:
            judged = [_judge(text, bias, of_word) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score for score, _ in judged],
                                "worst_sentence": [sentence for _, sentence in judged]})
    return score


def score_toxicity(docs: DataFrame, model: tuple[float, dict[str, float]]) -> DataFrame:
    """``doc_id, score, worst_sentence`` of every document.

    ``score`` is the probability that some sentence is toxic and
    ``worst_sentence`` the likeliest one.  Null and empty texts have no
    sentence and score 0.  Rows that repeat or lack a ``doc_id`` are scored
    like any other.
    """
    prepare_workers(docs.sparkSession)
    return map_rows(texts_of(docs), _scorer(*model), "doc_id long, score double, worst_sentence string")


def drop_toxic_texts(docs: DataFrame, model: tuple[float, dict[str, float]], threshold: float) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text scores ``threshold`` or more."""
    bias, weights = model
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_word = _WordWeights(weights)
        for batch in batches:
            yield batch.filter(pa.array([_judge(text or "", bias, of_word)[0] < threshold
                                         for text in batch.column(place).to_pylist()], pa.bool_()))

    prepare_workers(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents that are not held out.

    More than ``most`` labels are thinned by a hash of the ``doc_id``.  So few
    ids can go to every worker, and no text is shuffled.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic")).where(~held_out(F.col("doc_id")))
    share = most / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return texts_of(docs).join(F.broadcast(known), "doc_id").select("text", "toxic")


def toxicity_report(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score and verdict of the whole ``documents`` table."""
    docs = read_corpus(spark, folder)
    model = train(labelled_texts(docs, read_corpus(spark, folder, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "worst_sentence")
