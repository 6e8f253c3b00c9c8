"""Find personal data in texts, also where it is written to escape a plain search.

Plain e-mail addresses, IPv4 addresses, payment card and phone numbers are found
by pattern. For the rest, transducers rewrite the text step by step: look-alike
letters to ASCII, spelled digits to digits, "(at)" and "dot" to their signs. Each
keeps a table of its edits, so an identifier found in the rewritten text maps back
to the exact characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.spans import Span, beyond, digest, ordered, written
from factorflow.llm.text_batches import slices

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+@-]+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Letters that look like ASCII ones: Cyrillic, Greek, then full-width forms by rule.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВНοναιρτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhkmtbhAEOPCYXIJSKMTBHovaiptABEZHIKMNOPTYX"
) | {0xFEE0 + c: c for c in range(33, 127)}
LOOK_ALIKE = re.compile("[" + "".join(map(chr, LOOK_ALIKES)) + "]")

DIGITS = {
    "zero": "0", "oh": "0", "null": "0", "cero": "0", "zéro": "0", "one": "1", "eins": "1", "uno": "1", "un": "1", "two": "2", "zwei": "2",
    "dos": "2", "deux": "2", "three": "3", "drei": "3", "tres": "3", "trois": "3", "four": "4", "vier": "4", "cuatro": "4", "quatre": "4",
    "five": "5", "fünf": "5", "cinco": "5", "cinq": "5", "six": "6", "sechs": "6", "seis": "6", "seven": "7", "sieben": "7", "siete": "7",
    "sept": "7", "eight": "8", "acht": "8", "ocho": "8", "huit": "8", "nine": "9", "neun": "9", "nueve": "9", "neuf": "9",
}
_WORD = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
_DIGIT, _GAP = rf"(?:{_WORD}|[0-9])", r"[\x20,-]{1,2}"
#: Runs of any length with a spelled digit, as part of an address or number may have just one, and long runs of single figures.
SPELLED = re.compile(rf"\b(?=[a-zéü0-9])(?:[0-9]{_GAP})*{_WORD}(?:{_GAP}{_DIGIT})*\b|\b[0-9](?:{_GAP}[0-9]){{5,}}\b", re.I)
AT = re.compile(r"(?:(?<!\s)\s+)?[\[({<]\s*(?:at|@|ät|arroba|arobase)\s*[\])}>]\s*|(?<!\s)\s+(?:at|arroba|arobase)\s+(?=[A-Za-z0-9-]+(?:\s*[\[({<]?\s*\b(?:dot|punkt|punto|point)\b|\.[A-Za-z]))", re.I)
DOT = re.compile(r"(?:(?<!\s)\s+)?[\[({<]\s*(?:dot|\.|punkt|punto|point)\s*[\])}>]\s*|(?<=[A-Za-z0-9])\s+(?:dot|punkt|punto|point)\s+(?=[A-Za-z0-9])", re.I)
#: A text without any of these has no disguise: brackets around a sign, or its name between white space.
SIGN_NAME = re.compile(r"[\[({<]\s*(?:at|@|ät|arroba|arobase|dot|\.|punkt|punto|point)\s*[\])}>]|\s(?:dot|punkt|punto|point|arroba|arobase)\s|\sat\s+[a-z0-9-]+\.[a-z]", re.I)


class Rewritten:
    """A text after some transducers, with the way back to the source."""

    def __init__(self, text: str):
        self.text = text
        self.layers: list[tuple[list[int], list[tuple[int, int, int, int]]]] = []

    def apply(self, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> None:
        """Rewrite every match, and keep where it stood before and stands now."""
        parts, edits, at, shift = [], [], 0, 0
        for match in pattern.finditer(self.text):
            new = replace(match)
            if new != match[0]:
                parts += [self.text[at : match.start()], new]
                edits.append((match.start() + shift, match.start() + shift + len(new), match.start(), match.end()))
                shift += len(new) - len(match[0])
                at = match.end()
        if edits:
            self.text = "".join([*parts, self.text[at:]])
            self.layers.append(([e[0] for e in edits], edits))

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span of a span of the rewritten text, and whether it was edited."""
        changed = False
        for starts, edits in reversed(self.layers):
            first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
            changed |= last > first or (last >= 0 and edits[last][1] > start)
            places = []
            for k, at, side in ((first, start, 2), (last, end, 3)):
                if k < 0:
                    places.append(at)
                elif at < edits[k][1] or (side == 3 and at == edits[k][1]):
                    places.append(edits[k][side])
                else:
                    places.append(at - edits[k][1] + edits[k][3])
            start, end = places
        return start, end, changed


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(number: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(number))) % 10 == 0


def _addresses(text: str, at: int, end: int) -> Iterator[tuple[int, int]]:
    """E-mail addresses in a run of their characters. What fails at one place fails up to its "@"."""
    while at < end:
        match = EMAIL.match(text, at, end)
        if match:
            yield match.span()
            at = match.end()
        else:
            at = text.find("@", at, end) + 1 or end


def plain(text: str) -> list[Span]:
    """Identifiers as they stand: per kind the leftmost matches that do not overlap; those that fail its test are dropped."""
    found: list[Span] = []
    at = text.find("@")
    while at >= 0:  # an address lies in one run of its characters
        start = at
        while start and LOCAL_PART.match(text[start - 1]):
            start -= 1
        end = LOCAL_PART.match(text, at).end()
        found += [(*span, "email") for span in _addresses(text, start, end)]
        at = text.find("@", end)
    if DIGIT.search(text):
        found += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split("."))]
        found += [(m.start(), m.end(), "card") for m in CARD.finditer(text) if 12 <= len(n := _digits(m[0])) <= 19 and _luhn(n)]
        if "+" in text:
            found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return ordered(found, KINDS)


def disguised(text: str) -> list[Span]:
    """Identifiers that show only in the rewritten text, as spans of the source."""
    new = Rewritten(text)
    if not text.isascii():
        new.apply(LOOK_ALIKE, lambda m: m[0].translate(LOOK_ALIKES))
    if SIGN_NAME.search(new.text):
        new.apply(AT, lambda m: "@")
        new.apply(DOT, lambda m: ".")
    new.apply(SPELLED, lambda m: "".join(DIGITS.get(d.lower(), d) for d in re.split(r"[\x20,-]+", m[0])))
    if not new.layers:
        return []
    mapped = [(*new.source(start, end), kind) for start, end, kind in plain(new.text)]
    return [(start, end, kind) for start, end, changed, kind in mapped if changed]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for first, last, _, _ in slices(texts):
            counts, sums, spans, added = {k: [] for k in KINDS}, [], [], []
            for text in texts.slice(first, last - first).to_pylist():
                base = plain(text)
                more = beyond(disguised(text), base)
                for kind in KINDS:
                    counts[kind].append(sum(s[2] == kind for s in base))
                sums.append(digest(base))
                spans.append(written(ordered([*base, *more], KINDS)))
                added.append(len(more))
            columns = [*(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(sums), pa.array(spans), pa.array(added, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), *columns], ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every text.

    Returns `id_column`, the number of plain finds n_email, n_ip, n_card and n_phone,
    the SHA-256 of their spans, `spans` with all finds as kind:start:end in code points,
    end exclusive, and n_disguised, the finds that only the rewritten text shows. One of
    those may overlap plain finds if it reaches beyond them.
    Null text counts as empty; repeated rows give repeated results; other columns are
    ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"
    return texts.mapInArrow(_find, schema).withColumnRenamed("id", id_column)
