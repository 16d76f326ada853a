"""Token ids of texts with a stored byte-level BPE tokenizer."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG = 100_000


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a stored token stands for: printable ones themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with a tokenizer file; a special token's name in a text becomes that token.

    The file's merges are applied by the faster of two libraries that give the
    same ids. Texts over _LONG characters, in which it cannot split very long runs of
    white space, and texts that name special tokens go to the other one.
    """

    def __init__(self, path: str):
        self._complete = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self._special = special = {t["content"] for t in stored["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, end: int) -> np.ndarray:
        """The ids of ``text``, then ``end``."""
        if len(text) > _LONG or any(name in text for name in self._special):
            ids = self._complete.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array([*ids, end], dtype="<u4")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, made once per worker process."""
    return TextEncoder(path)
