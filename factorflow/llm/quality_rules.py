"""Rule-based quality of documents, and how much each reads like trusted text.

Two multinomials over hashed word n-grams are counted, one from trusted
documents, one from the whole corpus, with equal shares of each language. A
document's score is the log-likelihood ratio of its n-grams under the two, divided by their number. Scores are sums of
whole micro-nats, so a rerun gives the same verdict whatever the task order.

Everything is a column expression or an aggregate; texts are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorflow.llm.sizes import broadcast_up_to
from factorflow.sources.store import StageStore

GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Cells that n-grams hash into; bounds what is counted and what every task holds.
CELLS = 1 << 13
#: Documents whose score is below so many micro-nats for each n-gram are rejected.
LEAST_SCORE = -65_000
BROADCAST_ROWS = 2_000_000
#: What `judge` adds to each document.
VERDICT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"]


def _without(text: Column, characters: str, instead: str = "") -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(instead)), characters, text)


def _cells(hashes: Column) -> Column:
    """Cells of all single words and word pairs, given each word's hash."""
    cell = lambda h: F.pmod(h, F.lit(CELLS)).cast("int")
    firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.concat(F.transform(hashes, cell), F.transform(firsts, lambda h, i: cell(F.xxhash64(h, F.get(hashes, i + 1)))))


def _windows(hashes: Column) -> Column:
    """Hashes of all three-word windows, sorted, each with its place in the low `bits` bits."""
    firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    window = lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
    return F.sort_array(F.transform(firsts, lambda h, i: F.call_function("shiftleft", window(h, i), F.col("bits")).bitwiseOR(i.cast("long"))))


def _repeated_places(windows: Column) -> Column:
    """Places, in order, of the windows that the text has at least twice: they have an equal neighbour."""
    kind = lambda x: F.call_function("shiftright", x, F.col("bits"))
    repeated = F.filter(windows, lambda x, i: (kind(x) == kind(F.get(windows, i + 1))) | (kind(x) == kind(F.get(windows, i - 1))))
    return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`row`, each document with all its columns, then its base measures and `cells`, those of its n-grams."""
    text = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split(_without(F.col("text"), GAPS[1:], " "), " "), ""))
    hashed = words.withColumns({"hashes": F.transform("words", lambda w: F.xxhash64(w)), "bits": F.length(F.bin(F.size("words")))})
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(GAPS)) != "")
    counted = hashed.select(
        "row", "hashes", "bits",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), GAPS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        _windows(F.col("hashes")).alias("windows"),
    )
    placed = counted.withColumn("places", _repeated_places(F.col("windows")))
    inside = F.aggregate(
        "places", F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda so_far, at: F.struct((so_far["words"] + at + 3 - F.greatest(at, so_far["end"])).alias("words"), (at + 3).alias("end")),
        lambda so_far: so_far["words"],
    )
    return placed.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        inside.alias("n_repeat_words"), _cells(F.col("hashes")).alias("cells"),
    )


def cell_ratios(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> list[int]:
    """For each cell, the log-likelihood ratio of trusted to all text, in micro-nats; 0 without trusted text.

    Trusted text is scaled within each language to all text of that language, so the
    languages' shares in it decide nothing. The less trusted text a language has, the
    more its counts lean on all its text; with none they are equal. Counts cover every
    document; documents without `lang_column` count as one language. trusted_ids: one
    column, the ids of trusted documents.
    """
    trusted = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    lang = F.col(lang_column) if lang_column in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(lang, F.lit("")).alias("lang"))
    marked = texts.join(broadcast_up_to(trusted, BROADCAST_ROWS), F.col("id") == F.col("trusted_id"), "left")
    words = marked.select("lang", F.col("trusted_id").isNotNull().alias("trusted"), F.array_remove(F.split(_without(F.coalesce("text", F.lit("")), GAPS[1:], " "), " "), "").alias("words"))
    hashed = words.select("lang", "trusted", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    cells = hashed.select("lang", "trusted", F.explode(_cells(F.col("hashes"))).alias("cell"))
    counts = StageStore.fresh(docs.sparkSession, "quality-rules").write("counts", cells.groupBy("lang", "cell").agg(F.count("*").alias("all"), F.count_if("trusted").alias("trusted")))
    sizes = counts.groupBy("lang").agg(F.sum("all").alias("all_size"), F.sum("trusted").alias("trusted_size"))
    scaled = (F.col("trusted") * F.col("all_size").cast("double") + CELLS * F.col("all")) / (F.col("trusted_size") + CELLS)
    each = counts.join(broadcast_up_to(sizes, BROADCAST_ROWS), "lang").select("cell", "all", F.round(1000 * scaled).cast("long").alias("scaled"))  # whole numbers add up alike in any order
    sums = {r["cell"]: r for r in each.groupBy("cell").agg(F.sum("all").alias("all"), F.sum("scaled").alias("scaled")).collect()}  # at most CELLS rows
    return [round(1e6 * math.log((sums[c]["scaled"] / 1000 + 1) / (sums[c]["all"] + 1))) if c in sums else 0 for c in range(CELLS)]


def judge(docs: DataFrame, ratios: list[int], least_score: int = LEAST_SCORE, text_column: str = "text") -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns `row`, the document with all its columns, then n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, score (micro-nats for each n-gram, rounded
    down), base_failed and kept. Null text counts as empty, has a score of 0 and
    fails the base rules, as does any text of fewer than 50 words or with more than
    half its words in repeated three-word windows.
    """
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<long>")  # folded into one constant
    total = F.aggregate("cells", F.lit(0).cast("long"), lambda so_far, cell: so_far + F.get(table, cell))
    scored = measure(docs, text_column).withColumn("score", F.floor(total / F.greatest(F.size("cells"), F.lit(1)))).drop("cells")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def kept_documents(docs: DataFrame, ratios: list[int], least_score: int = LEAST_SCORE, text_column: str = "text") -> DataFrame:
    """The documents that `judge` keeps, with their own columns.

    Each row gets a number along with its verdict, which the filter also reads: Spark
    then filters on verdicts that are worked out, where it would otherwise push the
    filter below their computation, which then runs many times over.
    """
    judged = judge(docs, ratios, least_score, text_column).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return judged.where("kept AND number >= 0").select("row.*")
