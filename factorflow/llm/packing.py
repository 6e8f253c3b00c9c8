"""Pack tokenised documents into training sequences of a fixed length.

Method, shortest-pack-first over the length histogram. Documents are cut at
multiples of the sequence length, which leaves one shorter piece each. Lengths
are placed longest first, each into the packs that hold the fewest tokens and
still have room. All pieces of one length are placed together by counting packs
of one pattern, so the work depends on the sequence length, not on the number of
documents. Pieces are then numbered within their length and find their place in
a pattern by that rank.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.llm.text_batches import slices
from factorflow.llm.tokenizers_cache import byte_level_ids
from factorflow.sources.store import StageStore

#: Parts into which the pieces of one length are dealt to be numbered.
RANK_PARTS = 1024


def _pieces(path: str, length: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, last, _, _ in slices(texts):
                owners, starts, sizes, sums, totals, ids = [], [], [], [], [], []
                for k, encoded in enumerate(byte_level_ids(texts.slice(first, last - first).to_pylist(), path), first):
                    encoded = encoded.astype("<u4").tobytes() + end
                    for at in range(0, len(encoded), 4 * length):
                        piece = encoded[at : at + 4 * length]
                        owners.append(k)
                        starts.append(at // 4)
                        sizes.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                        totals.append(len(encoded) // 4)
                        ids.append(np.frombuffer(piece, "<i4") if with_ids else None)
                columns = [batch.column("id").take(pa.array(owners, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, sizes, sums, totals))]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def pack_histogram(counts: dict[int, int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with its number of packs, that hold `counts` pieces of each length."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    used: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if used and used[0] + length <= room:
                held = used[0]
                pattern, packs_there = packs[held].pop()
                if not packs[held]:
                    del packs[held]
                    used.pop(0)
            else:
                held, pattern, packs_there = 0, (), left
            placed = min(left, packs_there)
            for size, what, n in ((held + length, (*pattern, length), placed), (held, pattern, packs_there - placed)):
                if n and size:
                    if size not in packs:
                        packs[size] = []
                        insort(used, size)
                    packs[size].append((what, n))
            left -= placed
    return [p for size in used for p in packs[size]]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, by rank: the first rank of each run of places, its first sequence and its offset there."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rank = ranks.get(length, 0)
            found.setdefault(length, []).append((rank, sequence, offset))
            ranks[length] = rank + packs
            offset += length
        sequence += packs
    return {length: tuple(np.array(x, np.int64) for x in zip(*runs)) for length, runs in found.items()}


def _place(places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                first, base, at = places[int(length)]
                k = np.searchsorted(first, ranks[own], "right") - 1
                sequence[own], offset[own] = base[k] + ranks[own] - first[k], at[k]
            keep = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(sequence), pa.array(offset)], [*keep, "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut every document into pieces and give each a place in a sequence.

    tokenizer: path of a byte-level tokenizer file on every machine. Returns per
    piece: `id_column`, start (tokens of the document before it), length, ids_crc32
    of its little-endian 32-bit ids, doc_tokens, sequence_id and offset; with
    `with_ids` also its ids. Each document ends with `end_id`, so null and empty
    texts are one token. Repeated rows are packed as often as they occur. Other
    columns are ignored, whatever their names.
    """
    store = StageStore.fresh(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    pieces = store.write("pieces", texts.mapInArrow(_pieces(tokenizer, length, end_id, with_ids), schema))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(RANK_PARTS)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    before = counts.select("length", "part", (F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")).alias("before"))
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}  # at most `length` rows
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32"))
    ranked = pieces.withColumn("within", within).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within") - 1)
    columns = [c for c in pieces.columns if c != "part"]
    placed = ranked.select(*columns, "rank").mapInArrow(_place(_places(pack_histogram(histogram, length))), schema + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_column)
