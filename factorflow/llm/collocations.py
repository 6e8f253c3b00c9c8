"""Phrases whose words occur together far more often than by chance.

Counting is done in two steps, so that the many phrases that are too rare are never
stored with their words. First each task counts phrases by 41 bits of a hash, and the
cells that reach the least count over all texts are marked in a bitmap of fixed size.
Phrases grow by one word at a time: a phrase is frequent only if both of its longest
parts are, so longer ones are looked at only where the bitmap marks both parts. Then
one more pass counts the marked phrases by their words. Phrases that share a cell with
others cost a count, never a result.

Both steps cut the range of hashes into 2^`PART_BITS` parts. A task sends what it
counted of a part as one row, and Spark brings the rows of a part together to be added
up. So the rows that are sent grow with the texts, however many phrases are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.llm.text_batches import mix, words
from factorflow.sources.store import StageStore

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
#: Bytes that end a piece of text; phrases never reach across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Cells of the bitmap of frequent phrases, as a power of two.
BITMAP_BITS = 27
#: Parts that the range of hashes is cut into, as a power of two.
PART_BITS = 9
#: Counts that a task holds before it hands them on.
HELD_ENTRIES = 1_500_000
COUNTED = "part int, phrases binary, counts binary"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(BREAKS)] = 10
_PLACES = mix(np.arange(11, 11 + LONGEST, dtype=np.uint64)) | np.uint64(1)


def _phrase_keys(languages: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """A key for the phrase of `length` words that starts at each word but the last ones."""
    n = len(hashes) - length + 1
    total = languages[:n].copy()
    for k in range(length):
        total += hashes[k : k + n] * _PLACES[k]
    return mix(total)


def _cells(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - BITMAP_BITS)


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cells = _cells(keys)
    return (bitmap[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) == 1


def _marks(keys: np.ndarray) -> pa.RecordBatch:
    """The bits to set in a bitmap for these keys: place in the bitmap, bits."""
    cells = _cells(keys)
    bits = (np.uint64(1) << (cells & np.uint64(63))).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array((cells >> np.uint64(6)).astype(np.int32)), pa.array(bits)], ["at", "bits"])


def _bitmap(marks: DataFrame) -> np.ndarray:
    """The bitmap with these bits set; at most 2^BITMAP_BITS bits reach the driver."""
    rows = marks.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _words_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of every word of a batch (language, text), slice by slice: its language, hash and piece of text."""
    of_row = batch.column("language").to_numpy().view(np.uint64)
    for w in words(batch.column("text"), fold=_FOLD):
        if len(w.starts):
            text = np.repeat(np.arange(w.first, w.last), np.diff(w.of_text))
            yield of_row[text], w.hashes(), np.cumsum(w.data == 10)[w.starts] + text


def _cells_in(batch: pa.RecordBatch, lengths: tuple[int, ...], frequent: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys of the phrases of these lengths both of whose longest parts are frequent, and their counts."""
    for languages, hashes, piece in _words_of(batch):
        found = []
        for length in lengths:
            if len(hashes) < length:
                continue
            keys = _phrase_keys(languages, hashes, length)
            possible = piece[: len(keys)] == piece[length - 1 :]
            if frequent is not None:
                known = _marked(frequent, _phrase_keys(languages, hashes, length - 1))
                possible &= known[:-1] & known[1:]
            found.append(keys[possible])
        if found:
            yield np.unique(np.concatenate(found), return_counts=True)


def _phrases_in(batch: pa.RecordBatch, longest: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys of the frequent phrases, their counts, and their language and words, filled up with zeros.

    The phrase without words counts all words of its language.
    """
    for languages, hashes, piece in _words_of(batch):
        known = np.ones(len(hashes) + 1, bool)
        for length in range(min(longest, len(hashes)) + 1):
            keys = _phrase_keys(languages, hashes, length) if length else mix(languages)
            if length:
                known = known[:-1] & known[1:] & (piece[: len(keys)] == piece[length - 1 :]) & _marked(frequent, keys)
            at = np.flatnonzero(known[: len(keys)])
            keys, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
            first = at[first]
            phrases = np.zeros((len(keys), 1 + LONGEST), np.uint64)
            phrases[:, 0] = languages[first]
            phrases[:, 1 : 1 + length] = hashes[first[:, None] + np.arange(length)]
            yield keys, counts, phrases


def _added_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Counts of equal keys as one, by key."""
    keys, counts, *more = (np.concatenate(column) for column in zip(*parts))
    parts.clear()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.add.reduceat(counts[order], new), *(column[order[new]] for column in more)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds."""
    size = values.strides[0]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * size).astype(np.int32)), pa.py_buffer(values)])


def _counted(entries_in: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, ...]]], held_entries: int):
    """A function from batches of (language, text) to counts, a row for each part of the keys.

    Without words to tell phrases apart, the 32 bits of the key after its part's stand for them.
    """

    def rows(keys: np.ndarray, counts: np.ndarray, phrases: np.ndarray | None = None) -> pa.RecordBatch:
        part = (keys >> np.uint64(64 - PART_BITS)).astype(np.int32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        bounds = np.append(first, len(part))
        if phrases is None:
            phrases = (keys >> np.uint64(32 - PART_BITS)).astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(part[first]), _binary(phrases, bounds), _binary(counts.astype(np.uint32), bounds)], ["part", "phrases", "counts"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            for entries in entries_in(batch):
                held.append(entries)
                size += len(entries[0])
                if size > 2 * held_entries:
                    held = [_added_up(held)]
                    size = len(held[0][0])
                    if size > held_entries:
                        yield rows(*held[0])
                        held, size = [], 0
        if size:
            yield rows(*_added_up(held))

    return run


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _marks_of_full_cells(least: int):
    """A function from the counts of a part to the marks of its cells that reach `least`."""

    def run(part: pa.Table) -> pa.Table:
        cells, counts = _added_up([(_numbers(part["phrases"], np.uint32), _numbers(part["counts"], np.uint32).astype(np.int64))])
        keys = np.uint64(part["part"][0].as_py()) << np.uint64(64 - PART_BITS)
        keys = keys | cells[counts >= least].astype(np.uint64) << np.uint64(32 - PART_BITS)
        return pa.Table.from_batches([_marks(keys)])

    return run


def _phrases_of_part(least: int):
    """A function from the counts of a part to its phrases that reach `least`, and the number of words of languages."""

    def run(part: pa.Table) -> pa.Table:
        phrases = _numbers(part["phrases"], np.uint64).reshape(-1, 1 + LONGEST)
        keys = mix(phrases[:, 0] + (phrases[:, 1:] * _PLACES).sum(axis=1, dtype=np.uint64))
        _, counts, phrases = _added_up([(keys, _numbers(part["counts"], np.uint32).astype(np.int64), phrases)])
        kept = (counts >= least) | (phrases[:, 1] == 0)
        counts, phrases = counts[kept], phrases[kept]
        used = phrases[:, 1:] != 0
        bounds = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        found = _binary(phrases[:, 1:][used].astype(">u8"), bounds)
        return pa.table({"language": phrases[:, 0].view(np.int64), "phrase": found, "count": counts})

    return run


def _names_of_words(wanted: np.ndarray):
    """A function from batches of (language, text) to (name, word): the spelling of each word in the bitmap, once a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, np.uint64)
        for batch in batches:
            of_row = batch.column("language").to_numpy().view(np.uint64)
            for w in words(batch.column("text"), fold=_FOLD):
                if not len(w.starts):
                    continue
                hashes = w.hashes()
                languages = np.repeat(of_row[w.first : w.last], np.diff(w.of_text))
                at = np.flatnonzero(_marked(wanted, _phrase_keys(languages, hashes, 1)))
                found, where = np.unique(hashes[at], return_index=True)
                new = ~np.isin(found, told)
                if new.any():
                    told = np.concatenate([told, found[new]])
                    spelled = [w.data[w.starts[k] : w.ends[k]].tobytes().decode() for k in at[where[new]]]
                    yield pa.RecordBatch.from_arrays([_binary(found[new].astype(">u8"), np.arange(len(spelled) + 1)), pa.array(spelled, pa.string())], ["name", "word"])

    return run


def _marks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marks of words (language, name)."""
    for batch in batches:
        names = np.frombuffer(b"".join(batch.column("name").to_pylist()), ">u8").astype(np.uint64)
        yield _marks(_phrase_keys(batch.column("language").to_numpy().view(np.uint64), names, 1))


def frequent_phrases(docs: DataFrame, store: StageStore, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Of documents (lang, language, text): phrases (lang, phrase, count) and words (lang, n).

    `language` is a hash of `lang`. A phrase is the hashes of its words, eight bytes each.
    """
    texts = docs.select("language", "text")
    frequent = None
    for lengths in [(1, 2), *((length,) for length in range(3, longest + 1))]:
        cells = texts.mapInArrow(_counted(partial(_cells_in, lengths=lengths, frequent=frequent), HELD_ENTRIES), COUNTED)
        marks = _bitmap(cells.groupBy("part").applyInArrow(_marks_of_full_cells(least), "at int, bits long"))
        frequent = marks if frequent is None else frequent | marks

    # these hold a language and up to five words each, so fewer are held at once
    counts = texts.mapInArrow(_counted(partial(_phrases_in, longest=longest, frequent=frequent), HELD_ENTRIES // 4), COUNTED)
    counts = counts.groupBy("part").applyInArrow(_phrases_of_part(least), "language long, phrase binary, count long")
    counts = store.write("phrases", counts.join(docs.select("lang", "language").distinct(), "language").drop("language"))
    is_phrase = F.octet_length("phrase") > 0
    return counts.where(is_phrase), counts.where(~is_phrase).select("lang", F.col("count").alias("n"))


def mine_collocations(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = LEAST_COUNT, top: int = TOP
) -> DataFrame:
    """The `top` phrases of two to five words of each language: lang, rank, phrase, a, l, r, n, score.

    a, l and r count the phrase and its two parts at the cut that holds it together
    least, n all words of the language; score = floor(1000 a n / (l r)). A phrase that
    occurs `least` times or more counts, unless a longer one that contains it occurs as
    often. Equal scores are ranked by a, then by the phrase's bytes. A to Z are
    lower-cased. Phrases do not reach across `BREAKS`. A null language is `NO_LANGUAGE`;
    null and empty texts hold no word; repeated rows count again. Other columns are
    ignored, whatever their names.
    """
    store = StageStore.fresh(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(language_column), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    texts = texts.withColumn("language", F.xxhash64("lang"))
    counts, total = frequent_phrases(texts, store, least)
    size = F.octet_length("phrase")
    candidates = counts.where(size > 8)

    parts = F.array(F.expr("substring(phrase, 1, octet_length(phrase) - 8)"), F.expr("substring(phrase, 9)"))
    extended = candidates.select("lang", F.explode(parts).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = store.write("kept", candidates.join(extended, ["lang", "phrase"], "left").where("longer IS NULL OR longer < count").select("lang", "phrase", F.col("count").alias("a")))

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), (size / 8 - 1).cast("int"))).alias("first")).selectExpr(
        "lang", "phrase", "a", "first", "substring(phrase, 1, 8 * first) AS left", "substring(phrase, 8 * first + 1) AS right"
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    cuts = cuts.join(F.broadcast(total), "lang").withColumns({"over": wide("a") * wide("n") * 1000, "under": wide("l") * wide("r")})
    weakest = cuts.withColumn("score", F.expr("over DIV under")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "first", "l", "r")).alias("cut"))

    # only phrases that can be among the first are spelled: equal ones at the end are told apart by their words
    close = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    leading = store.write("leading", weakest.withColumn("place", F.rank().over(close)).where(F.col("place") <= top).drop("place"))
    word = F.expr("transform(sequence(0, CAST(octet_length(phrase) / 8 AS INT) - 1), k -> substring(phrase, 8 * k + 1, 8))")
    used = leading.select(F.xxhash64("lang").alias("language"), F.explode(word).alias("name")).distinct()
    used = _bitmap(used.mapInArrow(_marks_of_words, "at int, bits long"))
    names = texts.select("language", "text").mapInArrow(_names_of_words(used), "name binary, word string").groupBy("name").agg(F.min("word").alias("word"))
    spelled = leading.select("lang", "phrase", F.posexplode(word).alias("at", "name")).join(names, "name")
    spelled = spelled.groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        leading.join(spelled, ["lang", "phrase"])
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
