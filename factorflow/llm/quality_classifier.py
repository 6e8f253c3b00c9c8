"""Quality of documents by supervised subword embeddings.

Every word and every run of three or four bytes within a word, its borders
included, hashes to a learned vector. A document is the average of its vectors;
a softmax over two outputs gives its quality. The vectors are trained by
stochastic gradient descent. For two outputs the average and the output layer are
linear, so scoring needs one number for each vector, summed over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.text_batches import GAP, words

CELLS = 1 << 14
WIDTH = 8
#: Labelled documents of each class to learn from, at most.
LEARNED_PER_CLASS = 1000

_SPREAD = np.uint32(2654435761)
_PLACES = (np.uint32(1), np.uint32(257), np.uint32(66049), np.uint32(16974593))


def _cells(column: pa.Array) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Per slice of texts: first, last, and pairs of cells and of where each text's cells begin and end."""
    for w in words(column):
        hashes = w.hashes()
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1  # a word that repeats the one before has a vector of its own
        again = again[np.isin(again, w.of_text, invert=True)]
        found = [((hashes % np.uint64(CELLS)).astype(np.int64), w.of_text), (np.zeros(len(again), np.int64), np.searchsorted(again, w.of_text))]
        data = w.data.astype(np.uint32)
        gap = GAP[w.data]
        for n in (3, 4):
            size = max(len(data) - n + 1, 0)
            rolled = np.full(size, n, np.uint32)
            valid = np.ones(size, bool)
            for k in range(n):
                rolled += data[k : k + size] * _PLACES[k]
                if 0 < k < n - 1:
                    valid &= ~gap[k : k + size]
            for k in range(1, n):  # runs that reach into the next text
                ends = w.bounds[1:] - k
                valid[ends[(ends >= 0) & (ends < size)]] = False
            at = np.flatnonzero(valid)
            found.append((((rolled[at] * _SPREAD) >> np.uint32(18)).astype(np.int64), np.searchsorted(at, w.bounds)))
        yield w.first, w.last, found


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's share of every cell it has."""
    for batch in batches:
        cells, shares = [], []
        for first, last, found in _cells(batch.column("text")):
            for k in range(last - first):
                own = np.bincount(np.concatenate([c[b[k] : b[k + 1]] for c, b in found]), minlength=CELLS)
                at = np.flatnonzero(own)
                cells.append(at.astype(np.int32))
                shares.append((own[at] / max(own.sum(), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(cells, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["id", "label", "cells", "shares"]
        )


@dataclass
class Classifier:
    """`weights` of each cell, and `bias`: together the log-odds of label 1."""

    weights: np.ndarray
    bias: float


def train(shares: np.ndarray, labels: np.ndarray, prior: float = 0.0, rounds: int = 60, rate: float = 40.0, seed: int = 0) -> Classifier:
    """Fit vectors and output layer by gradient steps on batches of documents.

    shares: documents by cells. prior: log-odds to add for classes that were sampled unevenly.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / WIDTH, 1 / WIDTH, (CELLS, WIDTH)).astype(np.float32)
    output, bias = draw.normal(0, 0.5, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    for turn in range(rounds):
        pace = rate * (1 - turn / rounds)
        order = draw.permutation(len(labels))
        for at in range(0, len(order), 64):
            own = order[at : at + 64]
            hidden = shares[own] @ vectors
            raw = hidden @ output + bias
            guess = np.exp(raw - raw.max(axis=1, keepdims=True))
            guess /= guess.sum(axis=1, keepdims=True)
            guess[np.arange(len(own)), labels[own]] -= 1
            guess /= len(own)
            back = guess @ output.T
            output -= 0.02 * pace * (hidden.T @ guess)
            bias -= 0.02 * pace * guess.sum(axis=0)
            vectors -= pace * (shares[own].T @ back)
    return Classifier(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]) + prior)


def held_out(id_column: str):
    """Documents kept from training: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Classifier:
    """Learn from at most `LEARNED_PER_CLASS` documents of each class, drawn by a hash of the id, none of them held out.

    Without labels of both classes, every score is the share of label 1, or a half without any.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label IN (0, 1) AND id IS NOT NULL")
    known = known.where(~held_out("id"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    prior = float(np.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)))
    if len(sizes) < 2:
        return Classifier(np.zeros(CELLS, np.float32), prior)
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(LEARNED_PER_CLASS) for k in (0, 1)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")  # at most 2 * LEARNED_PER_CLASS rows
    rows = sorted(sample.mapInArrow(_vectors, f"id {texts.schema['id'].dataType.simpleString()}, label int, cells array<int>, shares array<float>").toArrow().to_pylist(), key=lambda r: r["id"])
    if len({r["label"] for r in rows}) < 2:
        return Classifier(np.zeros(CELLS, np.float32), prior)
    shares = np.zeros((len(rows), CELLS), np.float32)
    for k, row in enumerate(rows):
        shares[k, row["cells"]] = row["shares"]
    found = np.array([r["label"] for r in rows])
    return train(shares, found, prior - float(np.log(found.sum() / (len(found) - found.sum()))))


def _score(model: Classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found in _cells(batch.column("text")):
                total, size = np.zeros(last - first), np.zeros(last - first)
                for cells, bounds in found:
                    sums = np.concatenate([[0.0], np.cumsum(model.weights[cells], dtype=np.float64)])
                    total += sums[bounds[1:]] - sums[bounds[:-1]]
                    size += np.diff(bounds)
                score = 1 / (1 + np.exp(-np.clip(total / np.maximum(size, 1) + model.bias, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), pa.array(np.round(score, 6))], ["id", "score"])

    return run


def score_quality(docs: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(`id_column`, score) of every document: the probability of label 1, from its whole text alone.

    Null and empty texts get the score of no evidence. Repeated rows give repeated
    results; other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_score(model), f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
