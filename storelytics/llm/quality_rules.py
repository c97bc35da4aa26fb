"""Rule-based quality filter as a short-circuit cascade.

Rules run until the first one rejects a document, so the order decides the
cost but never the verdict.  It is set from a small sample: rules that reject
many documents per second spent come first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from storelytics.llm.tables import map_rows, prepare_workers, read_corpus, texts_of

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\r\v\f"
# Documents on which costs and rejections are measured.
SAMPLE_DOCUMENTS = 500


class Page:
    """A text with the statistics that rules ask for, each computed at most once."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        # bytes.split cuts at ASCII white space only.
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, ASCII_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(ASCII_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three that the text holds at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times, covered, stop = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                covered += start + 3 - max(start, stop)
                stop = start + 3
        return covered


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is asked only about texts with at least one word."""

    name: str
    rejects: Callable[[Page], bool]


def _shouted(page: Page) -> bool:
    capitals = sum(1 for word in page.words if len(word) > 1 and (s := word.decode("utf-8", "replace")).upper() == s
                   and s.lower() != s)
    return 10 * capitals > 3 * len(page.words)


RULES = (
    Rule("symbols", lambda page: 10 * page.n_symbols > len(page.words)),
    Rule("repeated lines", lambda page: 10 * page.n_dup_lines > 6 * len(page.lines)),
    Rule("capitals", _shouted),
    Rule("exclamations", lambda page: 10 * page.text.count("!!") > len(page.words)),
    Rule("word length", lambda page: not 2 * len(page.words) <= page.word_chars <= 15 * len(page.words)),
    Rule("few distinct words", lambda page: 10 * len(set(page.words)) < len(page.words) ** 0.5),
)


def order_rules(rules: tuple[Rule, ...], sample: list[str]) -> tuple[Rule, ...]:
    """Rules by documents rejected per second, best first, as measured on the sample."""
    def worth(rule: Rule) -> float:
        pages = [page for page in map(Page, sample) if page.words]
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, pages))
        return rejected / (time.perf_counter() - began + 1e-9)
    return tuple(sorted(rules, key=worth, reverse=True))


SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, rejected_by string")


def _judge(rules: tuple[Rule, ...], min_words: int, max_repeated_percent: int):
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, page in zip(batch["doc_id"], map(Page, batch["text"])):
                n = len(page.words)
                failed = n < min_words or 100 * page.n_repeat_words > max_repeated_percent * n
                by = "base" if failed else next((rule.name for rule in rules if rule.rejects(page)), None)
                rows.append((doc_id, n, page.word_chars, page.n_symbols, page.n_dup_lines, page.n_repeat_words,
                             failed, by is None, by))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in SCHEMA.split(", ")])
    return judge


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                  max_repeated_percent: int = 50) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``kept`` and ``rejected_by``.

    Words are runs without ASCII white space.  The base test fails texts under
    ``min_words`` words and those where more than ``max_repeated_percent`` of the
    words lie in repeated three-word windows; null and empty texts fail it.  The
    others pass through the rules, and ``rejected_by`` names the first that
    rejects.  Rows that repeat or lack a ``doc_id`` are judged like any other.
    """
    prepare_workers(docs.sparkSession)
    texts = texts_of(docs)
    sample = [row["text"] for row in texts.select("text").limit(SAMPLE_DOCUMENTS).collect()]
    return map_rows(texts, _judge(order_rules(rules, sample), min_words, max_repeated_percent), SCHEMA)


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every row of ``documents``."""
    return judge_quality(read_corpus(spark, folder))
