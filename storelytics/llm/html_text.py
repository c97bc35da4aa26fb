"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  Each block's classifier cost ties it to the
content or to the boilerplate side, and smoothness edges tie it to blocks that
follow it or share its container.  The minimum cut is the labelling that pays
least: it follows the classifier where that is sure and the neighbours elsewhere.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm.tables import map_rows, prepare_workers, read_corpus

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
# Elements that can hold a whole part of a page; others need not be closed properly.
CONTAINERS = frozenset("article aside body dialog div dl fieldset figure footer form header html main menu nav ol "
                       "section table ul".split())
BOILERPLATE = frozenset("aside dialog footer form header menu nav".split())
CONTENT = frozenset("article main".split())
# Parts of class, id and role names.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
CONTENT_NAMES = frozenset("article content entry main post story text".split())

SURE, LIKELY = 8.0, 3.0
NEXT_BLOCK, SAME_CONTAINER = 0.6, 0.8


@dataclass
class Block:
    container: int
    cost: float
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _leaning(tag: str, attributes: str) -> float:
    """What a container says about the text in it: above 0 for content."""
    names = {part for match in _NAMES.findall(attributes) for name in match
             for part in re.split(r"[^a-z]+", name.lower())} if attributes and tag not in ("html", "body") else set()
    if tag in BOILERPLATE or names & BOILERPLATE_NAMES:
        return -SURE
    return LIKELY if tag in CONTENT or names & CONTENT_NAMES else 0.0


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with what their containers say."""
    found: list[Block] = []
    # Open containers: name, number, leaning of the container and all around it.
    stack, opened, block, links = [("", 0, 0.0)], 0, None, 0

    def add(text: str) -> None:
        nonlocal block
        if text:
            if block is None:
                block = Block(stack[-1][1], stack[-1][2])
                found.append(block)
            text = html.unescape(text)
            block.pieces.append(text)
            block.linked += len(text) if links else 0

    at = 0
    for match in _MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            links = 0 if match[2] else 1
        if not tag or tag in INLINE:
            continue
        block = None
        if tag in CONTAINERS:
            links = 0
            if not match[2]:
                opened += 1
                leaning, around = _leaning(tag, match[4]), stack[-1][2]
                # Boilerplate stays boilerplate whatever it contains.
                stack.append((tag, opened, min(around, leaning) if min(around, leaning) < 0 else max(around, leaning)))
            elif any(name == tag for name, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    add(page[at:])
    return [b for b in found if b.text]


def content_cost(block: Block) -> float:
    """Log-odds that a block is content, from its containers, links, length and punctuation."""
    text = block.text
    return (block.cost + 0.5 * math.log(len(text) / 40 + 0.2) - 4 * block.linked / len(text)
            + (0.5 if text[-1] in ".!?:;\"'" else -0.5))


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source side when the maximum flow has filled the cheapest cut.

    A node with a positive cost hangs on the source by that capacity, one with a
    negative cost on the sink.
    """
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left = list(costs)
    while True:
        came = {k: k for k, cost in enumerate(left) if cost > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            node = queue.popleft()
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in came:
                    came[other] = node
                    if left[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            return [k in came for k in range(len(costs))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(-left[end], left[path[-1]], *(room[a][b] for b, a in zip(path, path[1:])))
        left[end] += flow
        left[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The page's article as one line; empty if it has none."""
    found = blocks(page or "")
    edges, last = [], {}
    for k, block in enumerate(found):
        if k:
            edges.append((k - 1, k, NEXT_BLOCK))
        if block.container in last:
            edges.append((last[block.container], k, SAME_CONTAINER))
        last[block.container] = k
    kept = minimum_cut([content_cost(block) for block in found], edges)
    return " ".join(block.text for block, keep in zip(found, kept) if keep)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page) for page in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                            "n_chars": [len(text) for text in texts]})


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by one.  Null and empty pages, and pages without
    an article, have an empty text.  Rows that repeat or lack a ``page_id`` are
    pages like any other.
    """
    prepare_workers(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return map_rows(rows, _extract, "page_id long, url string, text string, n_chars long", "page_id")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_pages(read_corpus(spark, folder, "pages"))
