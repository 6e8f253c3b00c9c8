"""Find credentials in texts, by pattern and by a linear-chain conditional random field.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal
strings. The random field learns from those finds, and from invented secrets of many
forms put into sampled texts, what a secret looks like in its surroundings: it tags
every token of a text as the beginning, the inside or the outside of a secret, from its
shape, the words around it and the file, and so also finds secrets that no pattern
covers. Viterbi decodes the tokens of a text as one chain.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.spans import Span, beyond, digest, ordered, written
from factorflow.llm.text_batches import slices

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CAPITAL_INSIDE = re.compile(r"[a-z0-9][A-Z]")
DIGITS = re.compile(r"[0-9]+")
TOKEN = re.compile(r"([A-Za-z0-9+/_-]+)")
KINDS_OF_LETTERS = [(k, re.compile(f"[{p}]")) for k, p in (("d", "0-9"), ("x", "a-f"), ("l", "g-z"), ("u", "A-Z"), ("s", "+/_-"))]
KIND_OF_LETTER = {code: k for code in range(128) for k, p in KINDS_OF_LETTERS if p.match(chr(code))}

BEGIN, INSIDE, OUTSIDE = range(3)
FEATURES = 1 << 14
#: Texts with a digit that the random field learns from, at most, and as many without; and tokens of each.
LEARNED_TEXTS = 2000
LEARNED_TOKENS = 100
#: Tokens in a row that are learned together.
LEARNED_RUN = 25
LEARNED_AT_ONCE = 64
#: Strings whose scores are kept for the next text.
KEPT_SCORES = 200_000
REPLACEMENT = "[secret]"

LOWER, UPPER, FIGURES = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Forms of invented secrets: what may stand before the random part, its letters, its shortest and longest length.
INVENTED = (
    (("",), LOWER + FIGURES, 8, 16),
    (("",), LOWER + UPPER + FIGURES, 8, 44),
    (("",), UPPER + FIGURES, 12, 32),
    (("",), LOWER + UPPER, 16, 40),
    (("sk_live_", "pk-", "ghp_", "key-", "xoxb-"), LOWER + UPPER + FIGURES, 16, 40),
)
#: What introduces an invented secret, and what ends it.
INTRODUCED = (
    ("pwd: ", ""), ("pass=", ""), ("export DB_PASS=", ""), ("PGPASSWORD='", "'"), ("Authorization: Bearer ", ""), ("credentials: ", ""),
    ("key ", ""), ('"client_key": "', '"'), ("https://admin:", "@host"), ("login root / ", ""), ("auth = ", ";"), ("private key: ", ""),
    ("", ""), ("", ""), ("use ", ""), ("", "."),
)


def patterned(text: str) -> list[Span]:
    """Per kind the leftmost matches that do not overlap; too short ones are dropped."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return ordered(found, KINDS)


def secret_parts(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves stand in what `patterned` finds, without the names they are assigned to."""
    assigned = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return assigned + [(start, end) for start, end, kind in patterned(text) if kind != "assign"]


def with_invented(text: str, seed: int) -> tuple[str, tuple[int, int]]:
    """The text with an invented secret before one of its tokens, and where the secret stands."""
    draw = np.random.default_rng(seed)
    heads, letters, shortest, longest = INVENTED[draw.integers(len(INVENTED))]
    secret = heads[draw.integers(len(heads))] + "".join(draw.choice(list(letters), draw.integers(shortest, longest + 1)))
    before, after = INTRODUCED[draw.integers(len(INTRODUCED))]
    at = places(*split(text))
    start = at[draw.integers(len(at))][0] if at else len(text)
    begin = start + len(before)
    return f"{text[:start]}{before}{secret}{after} {text[start:]}", (begin, begin + len(secret))


def split(text: str) -> tuple[list[str], list[str]]:
    """All tokens in text order, and what stands before, between and after them."""
    pieces = TOKEN.split(text)
    return pieces[1::2], pieces[::2]


def places(tokens: list[str], gaps: list[str]) -> list[tuple[int, int]]:
    out, at = [], 0
    for gap, token in zip(gaps, tokens):
        at += len(gap) + len(token)
        out.append((at - len(token), at))
    return out


def _shape(token: str) -> tuple[str, ...]:
    size = min(len(token) // 4, 12)
    kinds = "".join(k for k, p in KINDS_OF_LETTERS if p.search(token))
    return "any", f"size {size}", f"kinds {kinds}", f"both {size} {kinds}", f"spread {8 * len(set(token)) // len(token)}", f"capitals inside {min(len(CAPITAL_INSIDE.findall(token)), 3)} {kinds}"


def _looks(token: str) -> tuple:
    """Equal only for tokens of equal `_shape`, and quicker to tell."""
    inside = 0 if token[1:].islower() else min(len(CAPITAL_INSIDE.findall(token)), 3)
    return min(len(token) // 4, 12), frozenset(token.translate(KIND_OF_LETTER)), 8 * len(set(token)) // len(token), inside


def _word_before(token: str) -> tuple[str, ...]:
    return (f"word {token.lower()}",)


def _gap_before(gap: str) -> tuple[str, ...]:
    sign = gap.rstrip("\"' ")[-1:]
    return f"sign {'a' if sign.isalnum() else sign}", f"quoted {gap[-1:] in tuple('\"`') or gap[-1:] == chr(39)}"


def _gap_after(sign: str) -> tuple[str, ...]:
    return (f"next {'a' if sign.isalnum() else sign}",)


def _file(text: str) -> tuple[str, ...]:
    return (f"crowded {min(1000 * len(DIGITS.findall(text)) // (len(text) + 1), 8)}",)


#: Traits of a token: of its own shape, the word before it, and the characters on either side.
TRAITS = (_shape, _word_before, _gap_before, _gap_after)


def _sources(tokens: list[str], gaps: list[str]) -> tuple[list[str], ...]:
    """For each of `TRAITS`, the string that it reads for every token."""
    return tokens, ["", *tokens[:-1]], [g[-8:] for g in gaps[:-1]], [g[:1] for g in gaps[1:]]


def _hashed(traits: tuple[str, ...]) -> list[int]:
    return [zlib.crc32(t.encode()) % FEATURES for t in traits]


class _Scores(dict):
    """Scores of each tag for tokens and for what stands between them, computed when first met; maps a string to its row.

    A row holds two scores of each tag: of a token for itself and for the next one, of
    a gap for the token after it and for the one before it.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.rows = weights, array("d")
        self.by_traits: dict[tuple, list[float]] = {}

    def of(self, traits: tuple[str, ...]) -> list[float]:
        first, *others = _hashed(traits)
        return (self.weights[[first, *others]].sum(axis=0) if others else self.weights[first]).tolist()

    def __missing__(self, piece: str) -> int:
        if TOKEN.match(piece):
            looks = _looks(piece)
            own = self.by_traits.get(looks)
            if own is None:
                own = self.by_traits[looks] = self.of(_shape(piece))
            scores = own + self.of(_word_before(piece))
        elif len(piece) > 9:  # no more than this is read of a gap
            return self[piece[0] + piece[-8:]]
        else:
            scores = self.of(_gap_before(piece[-8:])) + self.of(_gap_after(piece[:1]))
        self[piece] = row = len(self.rows) // 6
        self.rows.extend(scores)
        return row

    def table(self, pieces: list[str]) -> np.ndarray:
        """The rows of all pieces."""
        if len(self) >= KEPT_SCORES:
            self.clear()
            self.rows = array("d")
        found = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        return np.frombuffer(self.rows).reshape(-1, 6)[found]


class RandomField:
    """Scores of traits for each tag, and of each tag after another; a secret's inside never follows its outside."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 3))
        self.steps = np.zeros((3, 3))
        self.steps[OUTSIDE, INSIDE] = -np.inf
        self.first = np.array([0, -np.inf, 0])
        self._scores: _Scores | None = None

    def learn(self, examples: list[tuple[list[list[int]], list[int]]], rounds: int = 8, rate: float = 0.2) -> None:
        """Gradient ascent on the likelihood of the tags, by forward and backward sums over runs of equal length at once."""
        by_length: dict[int, list] = {}
        for example in examples:
            by_length.setdefault(len(example[1]), []).append(example)
        batches = [own[k : k + LEARNED_AT_ONCE] for _, own in sorted(by_length.items()) for k in range(0, len(own), LEARNED_AT_ONCE)]
        batches = [(np.array([x[0] for x in b]), np.array([x[1] for x in b])) for b in batches]
        seen, seen_steps = np.full(self.weights.shape, 1e-8), np.full((3, 3), 1e-8)  # squared gradients so far: they set the pace of each weight
        for turn in range(rounds):
            for k in np.random.default_rng(turn).permutation(len(batches)):
                up, up_steps = self._gradient(*batches[k])
                seen += up**2
                seen_steps += up_steps**2
                self.weights += rate * up / np.sqrt(seen)
                self.steps += rate * up_steps / np.sqrt(seen_steps)
        self._scores = None

    def _gradient(self, traits: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        local = self.weights[traits].sum(axis=2)
        n = tags.shape[1]
        ahead, behind = np.zeros(local.shape), np.zeros(local.shape)
        ahead[:, 0] = self.first + local[:, 0]
        for k in range(1, n):
            ahead[:, k] = local[:, k] + np.logaddexp.reduce(ahead[:, k - 1, :, None] + self.steps, axis=1)
        for k in range(n - 2, -1, -1):
            behind[:, k] = np.logaddexp.reduce(self.steps + (local[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        wrong = np.eye(3)[tags] - np.exp(ahead + behind - total[:, None, None])
        up = np.stack([np.bincount(traits.ravel(), np.repeat(wrong[:, :, tag].ravel(), traits.shape[2]), FEATURES) for tag in range(3)], axis=1)
        pairs = np.exp(ahead[:, :-1, :, None] + self.steps + (local + behind)[:, 1:, None, :] - total[:, None, None, None])
        right = np.bincount((3 * tags[:, :-1] + tags[:, 1:]).ravel(), minlength=9).reshape(3, 3)
        return up, right - pairs.sum(axis=(0, 1))

    def decode(self, local: np.ndarray) -> list[int]:
        """The likeliest tags, by Viterbi, given each token's scores."""
        best, came = self.first + local[0], []
        for own in local[1:]:
            ways = best[:, None] + self.steps
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def secrets(self, text: str) -> list[Span]:
        pieces = TOKEN.split(text)
        if len(pieces) == 1:
            return []
        if self._scores is None:
            self._scores = _Scores(self.weights)
        rows = self._scores.table(pieces)
        local = np.array(self._scores.of(_file(text))) + rows[1::2, :3]
        local[0] += self._scores.of(_word_before(""))
        local[1:] += rows[1:-2:2, 3:]
        local += rows[:-1:2, :3]
        local += rows[2::2, 3:]
        # if no token can gain by a tag, with the best steps to it and from it, then all are outside
        into, out = (max(0, x.max() - self.steps[OUTSIDE, OUTSIDE]) for x in (self.steps[:, :OUTSIDE], self.steps[:OUTSIDE, OUTSIDE]))
        if (np.maximum(local[:, BEGIN], local[:, INSIDE]) - local[:, OUTSIDE]).max() + into + out <= 0:
            return []
        found: list[Span] = []
        for (start, end), tag in zip(places(pieces[1::2], pieces[::2]), self.decode(local)):
            if tag == BEGIN:
                found.append((start, end, "tagged"))
            elif tag == INSIDE:
                found[-1] = (found[-1][0], end, "tagged")
        return found


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, traits, tags = [], [], []
        for key, text in zip(batch.column("draw").to_pylist(), batch.column("text").to_pylist()):
            secret = []
            if key % 2:  # patterned secrets inside an invented one would be counted twice
                text, invented = with_invented(text, key % (1 << 32))
                secret = [invented]
            secret += [s for s in secret_parts(text) if not secret or s[1] <= secret[0][0] or secret[0][1] <= s[0]]
            tokens, gaps = split(text)
            at = places(tokens, gaps)
            within = [next((s for s in secret if s[0] <= start and end <= s[1]), None) for start, end in at] if secret else [None] * len(at)
            runs = [range(k, min(k + LEARNED_RUN, len(at))) for k in range(0, len(at), LEARNED_RUN)]
            # runs with secrets first, then those with digits, then any
            runs.sort(key=lambda r: (all(within[k] is None for k in r), not any(DIGITS.search(tokens[k]) for k in r), zlib.crc32(f"{key} {r.start}".encode())))
            sources, file = _sources(tokens, gaps), _hashed(_file(text))
            for run in runs[: LEARNED_TOKENS // LEARNED_RUN]:
                order.append(key)
                traits.append([file + [h for t, source in zip(TRAITS, sources) for h in _hashed(t(source[k]))] for k in run])
                tags.append([OUTSIDE if within[k] is None else INSIDE if k > run.start and within[k] == within[k - 1] else BEGIN for k in run])
        yield pa.RecordBatch.from_arrays([pa.array(order, pa.int64()), pa.array(traits, pa.list_(pa.list_(pa.int32()))), pa.array(tags, pa.list_(pa.int32()))], ["draw", "traits", "tags"])


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> RandomField:
    """Learn from at most `LEARNED_TEXTS` texts that hold a digit and as many that hold none, drawn by a hash of id and text.

    Half of them get an invented secret.
    """
    texts = docs.where(F.col(text_column).isNotNull()).select(F.xxhash64(id_column, text_column).alias("draw"), F.col(text_column).alias("text"), F.col(text_column).rlike("[0-9]").alias("digit"))
    field, rows = RandomField(), []
    for own in (texts.where("digit"), texts.where("NOT digit")):
        cut = own.select("draw").orderBy("draw").limit(LEARNED_TEXTS).agg(F.max("draw")).first()[0]
        if cut is not None:
            rows += own.where(F.col("draw") <= cut).select("draw", "text").mapInArrow(_examples, "draw long, traits array<array<int>>, tags array<int>").collect()
    field.learn([(r["traits"], r["tags"]) for r in sorted(rows)])
    return field


def _scan(field: RandomField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, last, _, _ in slices(texts):
                counts, sums, spans = {k: [] for k in KINDS}, [], []
                for text in texts.slice(first, last - first).to_pylist():
                    base = patterned(text)
                    every = [*base, *beyond(field.secrets(text), base)]
                    for kind in KINDS:
                        counts[kind].append(sum(s[2] == kind for s in every))
                    sums.append(digest(base))
                    spans.append(written(ordered(every, KINDS)))
                columns = [*(pa.array(counts[k], pa.int64()) for k in KINDS[:3]), pa.array(sums), pa.array(spans), pa.array(counts["tagged"], pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), *columns], ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged"])

    return run


def find_secrets(docs: DataFrame, field: RandomField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text.

    Returns `id_column`, the number of finds by pattern n_assign, n_access and n_hex,
    the SHA-256 of their spans, `spans` with all finds as kind:start:end in code points,
    end exclusive, and n_tagged, the finds of the random field alone. Null text counts
    as empty; repeated rows give repeated results; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_tagged long"
    return texts.mapInArrow(_scan(field), schema).withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, field: RandomField, text_column: str = "text") -> DataFrame:
    """The documents with every secret replaced; `n_chars`, if there is one, follows a changed text. Null text stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            if text:
                base = patterned(text)
                parts, at = [], 0
                for start, end, _ in sorted([*base, *beyond(field.secrets(text), base)]):
                    if start >= at:
                        parts += [text[at:start], REPLACEMENT]
                    at = max(at, end)  # overlapping finds are one secret
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    columns = {text_column: redacted(F.col(text_column))}
    new = docs.withColumns(columns)
    return new.withColumn("n_chars", F.length(text_column).cast(new.schema["n_chars"].dataType)) if "n_chars" in docs.columns else new
