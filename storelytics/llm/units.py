"""Byte-level BPE of single words, and cutting texts where it never joins them."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import regex
import tiktoken

# How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Units whose ids a UnitIds table keeps.
_UNITS_KEPT = 500_000

_pattern = regex.compile(SPLIT_PATTERN)
# A space that the pattern can join to white space before it.
_joined_space = re.compile(r"\s (?:\s|$)")


def pre_tokens(text: str) -> list[str]:
    """The matches of the split pattern, which together are the whole text."""
    return _pattern.findall(text)


def units(text: str) -> list[str]:
    """Pieces of the text that each hold one or more whole pre-tokens.

    A space starts a new pre-token unless white space stands on both sides, so
    cutting at spaces is enough for most texts and far cheaper than the pattern.
    """
    if _joined_space.search(text):
        return pre_tokens(text)
    first, *rest = text.split(" ")
    pieces = [" " + piece for piece in rest]
    return [first, *pieces] if first else pieces


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The vocabulary's token bytes and ids, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def unit_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes ordinary text; strings that look like special tokens are text too."""
    return tiktoken.Encoding("units", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class UnitIds(dict):
    """Token ids of units as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encode = unit_encoder(ranks)

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= _UNITS_KEPT:
            self.clear()
        ids = self[unit] = np.array(self.encode(unit), "<u4").tobytes()
        return ids
