"""Exact token counts of every prefix of a text, for a tokenizer that merges characters within words.

Method, dynamic programming over prefixes. A word's best-known split ends in one
last token; for each prefix it is the token that ends there and may follow the
last token of what comes before it. Two tokens may follow each other when merging
their joined characters gives the two tokens back. So each prefix of a word costs
a few look-ups, and a text is the sum of its words. With the counts at hand, a
cut to a token budget or the count of a cut text needs no second encoding.
What stands between two spaces is counted once for many texts together.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.text_batches import slices
from factorflow.llm.tokenizers_cache import WordMemory, byte_characters

#: Where the tokenizer cuts text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A character with all that may compose with it: marks, and the later letters of Korean syllables.
COMPOSED = r"(?s).[\p{M}\u1160-\u11FF]*"
#: Text whose new words are worked out together.
LEARNED_BYTES = 8_000_000


def _lower(text: str) -> str:
    """Lower case letter by letter, so that no letter's form depends on its neighbours."""
    return text.lower() if text.isascii() else "".join(map(str.lower, text))


class PrefixCounter:
    """Counts for the words of one tokenizer file, whose vocabulary marks the end of a word."""

    def __init__(self, path: str):
        import regex

        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        known = set(model["vocab"]).difference(self.special)
        self.ending = {t.removesuffix(self.end): t for t in known if t.endswith(self.end)}
        self.inside = {t for t in known if not t.endswith(self.end)}
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(model["merges"])}
        self.made = {a + b: (k, (a, b)) for (a, b), k in self.ranks.items()}
        self.heads = {t[:k] for t in self.inside | self.ending.keys() for k in range(len(t) + 1)}
        self.of_byte = {b: c for c, b in byte_characters().items()}
        self.cut = regex.compile(WORDS)
        self.composed = regex.compile(COMPOSED)
        self.marked = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.follows = WordMemory(lambda pair: self._may_follow(*pair))
        self.reached = WordMemory(self._reach)
        self.shorter = WordMemory(lambda token: self._longest_token(token[1:]))
        self.before: tuple[str, list[str], list[str], list[int]] = "", [""], [""], [0]
        self.steps = WordMemory(self._steps)
        self.words = WordMemory(self._word)
        self.word_totals = WordMemory(self._word_total)
        self.totals = WordMemory(self._total)

    def _may_follow(self, last: str, token: str) -> bool:
        """Undo the merges that made the two tokens, latest first: none that joins them may come before the one undone."""
        limit = len(self.ranks)
        while True:
            if self.ranks.get((last, token), limit) < limit:
                return False
            made, parts = self.made.get(last, (-1, ()))
            made_too, parts_too = self.made.get(token, (-1, ()))
            if made > made_too:
                limit, last = made, parts[1]
            elif parts_too:
                limit, token = made_too + 1, parts_too[0]  # of equal merges the left one comes first
            else:
                return True

    def _longest_token(self, text: str) -> str:
        """The longest token inside a word that `text` ends with."""
        return next(text[k:] for k in range(len(text)) if text[k:] in self.inside)

    def _reach(self, text: str) -> tuple[str, str]:
        """The longest end of `text` with which a token begins, and the longest token that `text` ends with."""
        return next(text[k:] for k in range(len(text) + 1) if text[k:] in self.heads), self._longest_token(text)

    def _split(self, characters: str) -> tuple[list[str], list[str], list[int]]:
        """For each prefix of an unfinished word: its longest end with which a token begins, its last token and its tokens.

        Starts from what the word before has in common with it, so sorted words cost less.
        """
        before, begun, last, inner = self.before
        shared = 0
        for a, b in zip(before, characters):
            if a != b:
                break
            shared += 1
        begun, last, inner = begun[: shared + 1], last[: shared + 1], inner[: shared + 1]
        reached, follows, head = self.reached, self.follows, begun[-1]
        for end in range(shared + 1, len(characters) + 1):
            head, token = reached[head + characters[end - 1]]
            start = end - len(token)
            while start and not follows[last[start], token]:
                token = self.shorter[token]
                start = end - len(token)
            begun.append(head)
            last.append(token)
            inner.append(inner[start] + 1)
        self.before = characters, begun, last, inner
        return begun, last, inner

    def _finish(self, end: int, begun: list[str], last: list[str], inner: list[int]) -> int:
        """Tokens of the first `end` characters as a whole word: its last token is one that ends words."""
        head = begun[end]
        for start in range(end - len(head), end):
            token = self.ending.get(head[start - end :])
            if token and (not start or self.follows[last[start], token]):
                return inner[start] + 1
        raise ValueError(f"{self.path} has no token for the end of a word in {head!r}")

    def merges(self, characters: str) -> list[int]:
        """Tokens of each prefix of a word, given as one character for each byte."""
        split = self._split(characters)
        return [self._finish(end, *split) for end in range(1, len(characters) + 1)]

    def _byte_characters(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join(map(self.of_byte.__getitem__, word.encode()))

    def _word_total(self, word: str) -> int:
        """Tokens of a lower-case word."""
        characters = self._byte_characters(word)
        return self._finish(len(characters), *self._split(characters))

    def _steps(self, piece: str) -> bytes:
        """For text without a space: how much each character adds to the count, as 16-bit integers."""
        if piece.isascii() and piece.isalpha():
            counts = self.words[piece.lower()]
            return array("h", map(sub, counts, [0, *counts])).tobytes()
        counts, start, total = [], 0, 0
        for special in self.marked.finditer(piece):  # one token once it is whole, plain text until then
            own = [0, *self._plain(piece[start : special.end() - 1])]
            counts += [total + n for n in own[1:]]
            total += own[special.start() - start] + 1
            counts.append(total)
            start = special.end()
        rest = self._plain(piece[start:])
        counts = [*counts, *(total + n for n in rest)] if start else rest
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _plain(self, piece: str) -> list[int]:
        """Tokens of each prefix of text without special strings."""
        lower = _lower(piece)
        if len(lower) == len(piece) and unicodedata.is_normalized("NFC", piece):
            return self._normal(lower)
        return self._composing(piece)

    def _normal(self, lower: str) -> list[int]:
        """Tokens of each prefix of lower-case, composed text."""
        counts: list[int] = []
        for match in self.cut.finditer(lower):
            before = counts[-1] if counts else 0
            counts += [before] * (match.start() - len(counts))
            counts += [before + n for n in self.words[match[0]]]
        return counts + [counts[-1] if counts else 0] * (len(lower) - len(counts))

    def _composing(self, piece: str) -> list[int]:
        """Tokens of each prefix of text whose characters compose, or change in number when lower-cased.

        Prefixes that end between composed characters are prefixes of the normal form.
        One that ends inside a character differs from it there, so its last word is
        counted anew, from a border that what follows cannot move.
        """
        groups = self.composed.findall(piece)
        forms = [_lower(unicodedata.normalize("NFC", g)) for g in groups]
        whole = "".join(forms)
        normal = [0, *self._normal(whole)]
        # after a quote the border depends on the letters that follow: they may be a contraction
        borders = [0, *(m.start() for m in self.cut.finditer(whole) if whole[m.start() - 1 : m.start()] not in ("", "'")), len(whole)]
        counts, at, border = [], 0, 0
        for group, form in zip(groups, forms):
            while border + 1 < len(borders) and borders[border + 1] < at:
                border += 1
            for k in range(1, len(group)):
                first = borders[border]
                changed = whole[first:at] + _lower(unicodedata.normalize("NFC", group[:k]))
                counts.append(normal[first] + self._normal(changed)[-1])
            at += len(form)
            counts.append(normal[at])
        return counts

    def _word(self, word: str) -> list[int]:
        """Tokens of each prefix of a lower-case word."""
        counts = self.merges(self._byte_characters(word))
        if not word.isascii():
            counts = [counts[k - 1] for k in accumulate(len(c.encode()) for c in word)]
        if word[0] == "'" and len(word) > 1 and word[1].isalpha():  # cut short, a contraction is a quote and a word
            counts = [1, *(1 + n for n in self.merges(word[1:])[:-1]), counts[-1]]
        return counts

    def _total(self, piece: str) -> int:
        """Tokens of text without a space."""
        words = self.word_totals
        if piece.isascii() and piece.isalpha():
            return words[piece.lower()]
        plain = self.marked.split(piece)
        return len(plain) - 1 + sum([words[w] for part in plain for w in self.cut.findall(_lower(unicodedata.normalize("NFC", part)))])

    def learn(self, memory: WordMemory, pieces: list[str]) -> list:
        """What a memory holds for some different texts without a space; new ones are worked out in alphabetical order."""
        found = list(map(memory.get, pieces))
        for k in sorted((k for k, known in enumerate(found) if known is None), key=lambda k: pieces[k].lower()):
            found[k] = memory[pieces[k]]
        return found

    def counts(self, text: str) -> np.ndarray:
        """Tokens of text[:1], text[:2] and so on to the whole text."""
        steps = b"\0\0".join(map(self.steps.__getitem__, text.split(" ")))
        return np.cumsum(np.frombuffer(steps, np.int16), dtype=np.int32)


@lru_cache(maxsize=4)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _totals_and_cuts(counter: PrefixCounter, texts: pa.Array, budgets: Sequence[int]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Tokens of each text and, for each budget, the characters of its longest prefix within it."""
    split = pc.split_pattern(texts, " ")
    pieces = split.flatten().dictionary_encode()
    which = pieces.indices.to_numpy()
    after = np.cumsum(np.array(counter.learn(counter.totals, pieces.dictionary.to_pylist()), np.int64)[which])  # tokens up to the end of each piece
    firsts = np.append(0, np.cumsum(split.value_lengths().to_numpy()))
    before = np.append(0, after)[firsts]
    totals, fits = np.diff(before), []
    sizes = pc.utf8_length(pieces.dictionary).to_numpy() + 1  # with the space that follows
    for budget in budgets:
        fit = pc.utf8_length(texts).to_numpy().astype(np.int64)
        for k in np.flatnonzero(totals > budget):
            most = before[k] + budget
            cut = np.searchsorted(after, most, "right")  # the piece in which the budget runs out
            counts = counter.counts(pieces.dictionary[which[cut]].as_py())
            within = np.flatnonzero(counts <= most - (after[cut - 1] if cut else 0))
            fit[k] = sizes[which[firsts[k] : cut]].sum() + (within[-1] + 1 if len(within) else 0)
        fits.append(fit)
    return totals, fits


def _count(path: str, budgets: Sequence[int], with_prefixes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, last, _, bounds in slices(texts, LEARNED_BYTES):
                own = texts.slice(first, last - first)
                totals, fits = _totals_and_cuts(counter, own, budgets)
                columns = [batch.column("row").slice(first, last - first), *map(pa.array, (np.diff(bounds), totals, *fits))]
                names = ["row", "n_bytes", "n_tokens", *(f"chars_within_{b}" for b in budgets)]
                if with_prefixes:
                    counter.learn(counter.steps, pc.split_pattern(own, " ").flatten().unique().to_pylist())
                    prefixes = pa.array([counter.counts(text) for text in own.to_pylist()], pa.list_(pa.int32()))
                    columns, names = [*columns, prefixes], [*names, "prefix_tokens"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def count_tokens(
    docs: DataFrame, tokenizer: str, budgets: Sequence[int] = (2048,), with_prefixes: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token counts of every text, without added special tokens.

    tokenizer: path of the tokenizer file on every machine. Returns `id_column`,
    n_bytes, n_tokens and, for each budget, chars_within_<budget>: the characters
    of the longest prefix with at most so many tokens. With `with_prefixes`, also
    prefix_tokens, whose k-th entry is the exact count of the first k characters.
    Null text counts as empty. Repeated rows give repeated results; other columns
    are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    schema = f"row {texts.schema['row'].dataType.simpleString()}, n_bytes long, n_tokens long" + "".join(f", chars_within_{b} long" for b in budgets)
    return texts.mapInArrow(_count(tokenizer, budgets, with_prefixes), schema + ", prefix_tokens array<int>" * with_prefixes).withColumnRenamed("row", id_column)
