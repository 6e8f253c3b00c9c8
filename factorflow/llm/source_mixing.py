"""Mix sources of documents to target weights.

Each source gets a share of the mix by its weight, at most `max_epochs` times
its own size. What a clamped source cannot use is shared out again among the
others by weight, until no target is above its limit. A source is then taken as
many whole times as fit in its target, and the rest is drawn by a seeded hash.

Documents are never shuffled: the plan is one row per source, which names the
last drawn hash, and it applies to each document on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from factorflow.llm.sizes import broadcast_up_to
from factorflow.llm.text_batches import words
from factorflow.sources.store import StageStore

BROADCAST_SOURCES = 100_000
#: Bits of the hash by which words are counted before the exact cut is looked up.
CUT_BITS = 12


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of words between ASCII white space; 0 for null."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(np.diff(w.of_text) for w in words(text))]))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of the white space after its n-th word."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, 1, (n + leading).cast("int")), "")


def cycled_weights(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Add `weight`: the given weights in turn, sources in code point order, null last. One row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int")))


def water_fill(sizes: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` to (source, source_size, weight): capped shares of `share` times all sizes.

    A level rises until the targets `min(weight * level, max_epochs * source_size)`
    use up the budget; each step clamps the sources that the last level put above
    their limit. If the limits together are below the budget, all are met. With no
    positive weight every target is 0.
    """
    limit = F.col("source_size") * max_epochs
    budget = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        clamped = F.col("weight") * level > limit
        used, free = sizes.agg(F.sum(F.when(clamped, limit)), F.sum(F.when(~clamped, F.col("weight")))).first()
        raised = (budget - (used or 0)) / free if free else level
        if raised <= level:
            return sizes.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))
        level = raised


def plan_mix(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: `whole` times to take all of it, and the draw at which the last, partial time ends.

    measured: (source, words, draw) per document. targets: (source, source_size, target).
    Of the document at `last_draw`, `last_words` words are taken.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole).withColumn("quota", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    cell = F.shiftright("draw", 64 - CUT_BITS)
    cells = measured.groupBy("source", cell.alias("cell")).agg(F.sum("words").alias("words"))
    by_cell = Window.partitionBy("source").orderBy("cell")
    cells = cells.withColumn("before", F.sum("words").over(by_cell) - F.col("words")).alias("c")
    quotas = plan.select("source", "quota").alias("q")
    cut = cells.join(quotas, F.col("c.source").eqNullSafe(F.col("q.source"))).where("before < quota AND quota <= before + words")
    cut = cut.select("c.source", "cell", F.expr("quota - before").alias("rest")).alias("k")
    near = measured.alias("m").join(broadcast_up_to(cut, BROADCAST_SOURCES), F.col("m.source").eqNullSafe(F.col("k.source")) & (cell == F.col("cell")))
    near = near.groupBy("k.source", "draw", "rest").agg(F.sum("words").alias("words"))
    by_draw = Window.partitionBy("source").orderBy("draw")
    last = near.withColumn("before", F.sum("words").over(by_draw) - F.col("words")).where("before < rest AND rest <= before + words")
    last = last.select("source", F.col("draw").alias("last_draw"), F.expr("rest - before").alias("last_words")).alias("l")
    return plan.alias("p").join(last, F.col("p.source").eqNullSafe(F.col("l.source")), "left").select("p.*", "last_draw", "last_words")


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2, seed: int = 0,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """Decide for every document how much of it the mix takes.

    Returns one row per document: `row`, the document with all its columns, then
    words, source_size and target of its source, `whole`, the times that all of it
    is taken, and `part`, the words that a last, partial time takes: all, none, or,
    for one document of each source, some. Null text has no words; null is a source
    of its own. The draw hashes seed, id and text, so reruns agree; repeated rows
    share a draw, and where the cut falls on them each takes the same part.
    """
    measured = docs.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("words"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw"),
    )
    light = StageStore.fresh(docs.sparkSession, "mixing").write("sizes", measured.select("source", "words", "draw"))
    sizes = cycled_weights(light.groupBy("source").agg(F.sum("words").alias("source_size")), weights).persist()
    plan = plan_mix(light, water_fill(sizes, share, max_epochs)).alias("s")
    taken = F.when(F.col("draw") < F.col("last_draw"), F.col("words")).when(F.col("draw") == F.col("last_draw"), F.least("words", "last_words"))
    return (
        measured.alias("d")
        .join(broadcast_up_to(plan, BROADCAST_SOURCES), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("row", "words", "source_size", "target", "whole", F.coalesce(taken, F.lit(0)).cast("long").alias("part"))
    )


def mixed_documents(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, a partial copy cut after its last word.

    Has the documents' own columns; `n_chars`, if there is one, follows a cut text.
    """
    copies = F.concat(
        F.array_repeat(F.col("words"), F.col("whole").cast("int")), F.when(F.col("part") > 0, F.array(F.col("part"))).otherwise(F.array().cast("array<long>"))
    )
    taken = mixed.select("row", "words", F.explode(copies).alias("take"))
    cut = F.col("take") < F.col("words")
    text = F.when(cut, first_words(F.col("row")[text_column], F.col("take"))).otherwise(F.col("row")[text_column])
    out = []
    for name in mixed.schema["row"].dataType.names:
        column = F.col("row")[name]
        if name == text_column:
            column = text
        elif name == "n_chars":
            column = F.when(cut, F.length(text)).otherwise(column)
        out.append(column.alias(name))
    return taken.select(*out)
