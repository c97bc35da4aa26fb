"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of the text.  Its
covariance is shrunk towards its diagonal, and a document's score follows from
the difference of the two log-densities, computed with Cholesky factors that are
made once.  Texts are read once: training and scoring both work on their statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm.quality_rules import Page
from storelytics.llm.tables import keep_table, map_rows, prepare_workers, read_corpus, texts_of

SHRINKAGE = 0.2
# Smallest variance a statistic has in a class: a class of equal texts must not exclude all others.
LEAST_VARIANCE = 1e-3


def statistics(text: str) -> np.ndarray:
    """Numbers that describe how a text is written, transformed to be roughly symmetric."""
    page = Page(text)
    n, lines = len(page.words) + 1, len(page.lines) + 1
    letters = sum(map(len, page.words)) + 1
    return np.array([
        np.log(n),
        np.log(letters / n),
        np.log1p(20 * page.n_symbols / n),
        np.sqrt(page.n_repeat_words / n),
        np.sqrt(page.n_dup_lines / lines),
        np.log(n / lines),
        len(set(page.words)) / n ** 0.9,
        np.log1p(20 * text.count("!") / n),
        np.log1p(20 * (text.count(".") + text.count(",")) / n),
        np.sqrt(sum(word.isupper() for word in page.words) / n),
    ])


N_STATISTICS = len(statistics(""))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [statistics(text) for text in batch["text"]]})


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document; a null text counts as empty."""
    prepare_workers(docs.sparkSession)
    return map_rows(texts_of(docs), _measure, "doc_id long, statistics array<double>")


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, sum and sum of products per class: all that a Gaussian needs."""
    for batch in batches:
        for quality, rows in batch.groupby("quality")["statistics"]:
            x = np.column_stack([np.ones(len(rows)), np.stack(rows.to_numpy())])
            values = (x.T @ x).ravel()
            yield pd.DataFrame({"quality": quality, "place": np.arange(len(values)), "value": values})


@dataclass(frozen=True)
class Gaussian:
    """One class: log of its share, mean, and the inverse of its covariance's Cholesky factor."""

    log_share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = ((x - self.mean) @ self.whiten.T) ** 2
        return self.log_share + np.log(np.diag(self.whiten)).sum() - distance.sum(axis=1) / 2


def gaussian(products: np.ndarray, total: float) -> Gaussian:
    """The class whose rows, each led by a 1, have this sum of products."""
    n, mean = products[0, 0], products[0, 1:] / products[0, 0]
    covariance = products[1:, 1:] / n - np.outer(mean, mean)
    spread = np.diag(np.maximum(np.diag(covariance), LEAST_VARIANCE))
    shrunk = (1 - SHRINKAGE) * covariance + SHRINKAGE * spread + LEAST_VARIANCE * np.eye(len(mean))
    return Gaussian(np.log(n / total), mean, np.linalg.inv(np.linalg.cholesky(shrunk)))


def train(labelled: DataFrame) -> dict[int, Gaussian]:
    """Fit both classes on all rows of ``statistics`` and ``quality`` (0 or 1); a class without rows is absent."""
    prepare_workers(labelled.sparkSession)
    side = N_STATISTICS + 1
    sums = (labelled.mapInPandas(_moments, "quality int, place int, value double")
            .groupBy("quality", "place").agg(F.sum("value").alias("value")).toPandas())
    products = {int(q): rows.sort_values("place")["value"].to_numpy().reshape(side, side)
                for q, rows in sums.groupby("quality")}
    total = sum(p[0, 0] for p in products.values())
    return {q: gaussian(p, total) for q, p in products.items()}


def _scorer(model: dict[int, Gaussian]):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["statistics"].to_list()).reshape(-1, N_STATISTICS)
            if len(model) == 2:
                difference = np.clip(model[1].log_density(x) - model[0].log_density(x), -500, 500)
                scores = 1 / (1 + np.exp(-difference))
            else:
                scores = np.full(len(x), 1.0 if 1 in model else 0.0 if 0 in model else 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})
    return score


def score_quality(measured: DataFrame, model: dict[int, Gaussian]) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every measured document.

    Null and empty texts are scored by their statistics like any other, and so
    are rows that repeat or lack a ``doc_id``.  A model that saw one class only
    gives every document that class, one that saw none gives 0.5.
    """
    prepare_workers(measured.sparkSession)
    return map_rows(measured, _scorer(model), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``statistics`` and ``quality`` of the labelled documents that are not held out."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").cast("int").alias("quality")).where(~held_out(F.col("doc_id")))
    return measured.join(known, "doc_id").select("statistics", "quality")


def quality_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of the whole ``documents`` table."""
    measured = keep_table(measure(read_corpus(spark, folder)), "statistics")
    model = train(labelled(measured, read_corpus(spark, folder, "labels")))
    return score_quality(measured, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
