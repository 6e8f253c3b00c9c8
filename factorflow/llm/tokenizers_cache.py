"""Public tokenizers inside a task: loaded once per process, words remembered between texts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

#: Words that a process remembers at most, and their characters; then it starts afresh.
REMEMBERED = 400_000
REMEMBERED_CHARACTERS = 4_000_000

#: How the byte-level tokenizers cut text before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordMemory(dict):
    """A dictionary that works out the value of a missing word, or pair of tokens, by `encode`."""

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode = encode
        self.characters = 0

    def __missing__(self, word):
        self.characters += len(word)
        if len(self) >= REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.clear()
            self.characters = len(word)
        value = self[word] = self.encode(word)
        return value


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else the next from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def _byte_level(path: str):
    """A fast encoder with the vocabulary of the tokenizer file, and the file's special strings."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = [t["content"] for t in spec["added_tokens"]]
    to_byte = byte_characters()
    ranks = {bytes(to_byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}), special


def byte_level_ids(texts: list[str], path: str) -> Iterator[np.ndarray]:
    """Each text's ids as the tokenizer file gives them, without added special tokens."""
    fast, special = _byte_level(path)
    for text in texts:
        if any(s in text for s in special):
            yield np.array(load(path).encode(text, add_special_tokens=False).ids, "<u4")
        else:
            yield fast.encode_to_numpy(text, disallowed_special=())
