"""Fingerprints that tell by how many paragraphs two texts differ.

A fingerprint is an invertible Bloom lookup table: every distinct paragraph's
digest is added to one cell in each of three rows. Subtracting two tables leaves
the digests that only one text has; peeling recovers them from cells that hold a
single digest. If the difference is too large for the table, the two lists of
digests are tried again in a larger one, until all succeed.

The texts are shuffled once, to bring each next to its successor. Cells are rows of
a table that holds no empty ones, and peeling is grouped sums over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.sources.store import StageStore

ROWS, PER_ROW = 3, 8
#: Low bits of a digest that check the others.
CHECK_BITS = 16
#: Rows of cells peeled in turn before a larger table is tried.
PEELING_STEPS = 9
#: Tables that are tried for a pair.
TURNS = 8
#: Cells that count the digests recovered, of the first text and of the second.
FOUND_A, FOUND_B = -1, -2
#: Documents of one run of neighbours, and runs at most.
RUN_DOCUMENTS, RUNS = 500, 2048


def digests(text: Column) -> Column:
    """Checked digests of a text's distinct paragraphs; a paragraph ends with its line or with a full stop and a space."""
    parts = F.array_remove(F.split(F.replace(text, F.lit(". "), F.lit(".\n")), "\n"), "")
    high = lambda part: F.xxhash64(part).bitwiseAND(-(1 << CHECK_BITS))
    return F.transform(F.array_distinct(F.transform(parts, high)), lambda h: h.bitwiseOR(_check(h)))


def _check(high: Column) -> Column:
    return F.xxhash64(high).bitwiseAND((1 << CHECK_BITS) - 1)


def _in_cell(digest: Column, cell: Column) -> Column:
    """Whether a digest belongs to a cell; each row of cells goes by three bits of its own."""
    own = F.call_function("shiftright", digest, (F.lit(CHECK_BITS) + 3 * F.shiftright(cell, 3)).cast("int"))
    return own.bitwiseAND(PER_ROW - 1) == cell.bitwiseAND(PER_ROW - 1)


def sketch(found: Column) -> Column:
    """Cells of a list of digests: how many each holds, and their exclusive or."""
    cell = lambda c: F.aggregate(F.filter(found, lambda d: _in_cell(d, c)), _cell(F.lit(0), F.lit(0)), lambda so_far, d: _cell(so_far["n"] + 1, so_far["x"].bitwiseXOR(d)))
    return F.transform(F.sequence(F.lit(0), F.lit(ROWS * PER_ROW - 1)), cell)


def _cell(n: Column, x: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), x.cast("long").alias("x"))


def fingerprint(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.concat(F.lower(F.hex(c["x"])), F.lit("."), c["n"].cast("string"))), " ")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next`, a struct of the given columns of the document with the next larger `id`; the last gets the first.

    Documents are cut into runs at some of their own ids. The first document of
    each run is copied to the end of the run before, so no run needs another.
    A null id comes before all others; equal ids follow each other by text.
    """
    key = F.coalesce(F.col("id"), F.lit(-(1 << 63)))
    n, least = docs.agg(F.count("*"), F.min(key)).first()
    runs = min(n // RUN_DOCUMENTS + 1, RUNS)
    inner = docs.agg(F.percentile_approx(key, [k / runs for k in range(1, runs)] or [0.5], 10 * runs)).first()[0] or []
    starts = sorted({least or 0, *(inner if runs > 1 else [])})
    table = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    placed = docs.withColumn("key", key).withColumn("run", F.size(F.filter(table, lambda s: s <= F.col("key"))))
    first = F.get(table, F.col("run") - 1) == F.col("key")
    before = F.when(F.col("run") > 1, F.col("run") - 1).otherwise(len(starts))
    homes = F.when(first, F.array(F.struct(F.col("run").alias("run"), F.lit(False).alias("copy")), F.struct(before.alias("run"), F.lit(True).alias("copy"))))
    homes = homes.otherwise(F.array(F.struct(F.col("run").alias("run"), F.lit(False).alias("copy"))))
    spread = placed.withColumn("home", F.explode(homes))
    order = Window.partitionBy("home.run").orderBy("home.copy", "key", "text")
    return spread.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT home.copy").drop("home", "run", "key")


def _place(digest: Column, row: int, per_row: Column, turn: int) -> Column:
    """The cell of a digest in a row of a table with `per_row` cells a row; each turn deals digests anew."""
    spread = F.shiftright(digest, CHECK_BITS + 3 * row) if turn == 0 else F.xxhash64(digest, F.lit(ROWS * turn + row))
    return row * per_row + spread.bitwiseAND(per_row - 1)


def _peeled(pairs: DataFrame, turn: int) -> DataFrame:
    """(pair, only_a, only_b, whole): digests that one table recovers from a minus b, for lists a and b.

    Subtraction is done while adding: digests of b count -1, so common ones vanish.
    Each step takes one row of cells. A digest that is alone there leaves its cells
    in the other rows too. As it has one cell a row, no step takes it twice.
    Rows stay where `pair` was dealt to, so all steps are one stage.
    """
    size = F.size("a") + F.size("b")
    per_row = F.lit(PER_ROW).cast("long") if turn == 0 else F.greatest(F.lit(2 * PER_ROW), F.pow(F.lit(2), F.ceil(F.log2(size * 2 / ROWS)) + turn - 1)).cast("long")
    signed = F.concat(*(F.transform(side, lambda d: F.struct(d.alias("x"), F.lit(sign).cast("long").alias("n"))) for side, sign in (("a", 1), ("b", -1))))
    entry = lambda cell, n, x: F.struct(cell.cast("long").alias("cell"), n.alias("n"), x.alias("x"))
    x, n, cell, width = F.col("x"), F.col("n"), F.col("cell"), F.col("per_row")
    held = pairs.repartition("pair").select("pair", per_row.alias("per_row"), F.explode(signed).alias("d")).select("pair", "per_row", "d.*")
    held = held.select("pair", "per_row", F.explode(F.array(*(entry(_place(x, r, width, turn), n, x) for r in range(ROWS)))).alias("e"))
    summed = lambda df: df.groupBy("pair", "per_row", "e.cell").agg(F.sum("e.n").alias("n"), F.bit_xor("e.x").alias("x")).where("n <> 0 OR x <> 0")
    held = summed(held)
    for step in range(PEELING_STEPS):
        r = step % ROWS
        alone = (F.abs(n) == 1) & (cell == _place(x, r, width, turn)) & (_check(x.bitwiseAND(-(1 << CHECK_BITS))) == x.bitwiseAND((1 << CHECK_BITS) - 1))
        found = entry(F.when(n > 0, FOUND_A).otherwise(FOUND_B), F.lit(1).cast("long"), F.lit(0).cast("long"))
        others = [entry(_place(x, other, width, turn), -n, x) for other in range(ROWS) if other != r]
        held = summed(held.select("pair", "per_row", F.explode(F.when(alone, F.array(found, *others)).otherwise(F.array(entry(cell, n, x)))).alias("e")))
    count = lambda mark: F.coalesce(F.sum(F.when(cell == mark, n)), F.lit(0))
    return held.groupBy("pair").agg(count(FOUND_A).alias("only_a"), count(FOUND_B).alias("only_b"), F.min(cell < 0).alias("whole"))


def _differences(pairs: DataFrame, store: StageStore) -> DataFrame:
    """(pair, only_a, only_b) of every pair whose lists differ, with a larger table where one fails; after `TURNS` tables, by comparing the lists."""
    done, left = [], pairs
    for turn in range(TURNS):
        tried = store.write(f"peeled-{turn}", _peeled(left, turn))
        done.append(tried.where("whole").drop("whole"))
        failed = tried.where("NOT whole").select("pair")
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, done)
        left = pairs.join(failed, "pair", "left_semi")
    missing = lambda a, b: F.size(F.array_except(a, b)).cast("long")
    return reduce(DataFrame.unionByName, [*done, left.select("pair", missing("a", "b").alias("only_a"), missing("b", "a").alias("only_b"))])


def _shared(only_a: Column, only_b: Column, size_a: Column) -> Column:
    """Paragraphs in both texts over those in either; 1 for two texts without any."""
    either = size_a + only_b
    return F.when(either == 0, 1.0).otherwise((size_a - only_a) / either)


def compare_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and its edited text, and compare them and the next document.

    In the edited text, the last half of the characters, rounded down, gives way to
    as many, or all, first ones of the next document. Returns `id_column`, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, the
    shares of common paragraphs. Null text counts as empty. A repeated row is the
    next document of its copy. Other columns are ignored, whatever their names.
    """
    store = StageStore.fresh(docs.sparkSession, "fingerprints")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.col("next.text"), half))
    listed = with_next(texts, ["text"]).withColumn("edited", edited).select(
        F.monotonically_increasing_id().alias("row"), "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("edit"), digests(F.col("next.text")).alias("other"),
    )
    stored = store.write("digests", listed)
    pair = lambda k, other: F.struct((F.col("row") * 2 + k).alias("pair"), F.col("own").alias("a"), F.col(other).alias("b"))
    pairs = stored.select(F.explode(F.array(pair(0, "edit"), pair(1, "other"))).alias("p")).select("p.*")
    only = lambda k, side: F.coalesce(F.sum(F.when(F.col("pair") % 2 == k, F.col(side))), F.lit(0)).alias(f"{side}_{k}")
    found = _differences(pairs, store).groupBy(F.shiftright("pair", 1).alias("row")).agg(*(only(k, side) for k in (0, 1) for side in ("only_a", "only_b")))
    sketched = stored.select(
        "row", "id", "n_chars", "edited_sha256", F.size("own").alias("size"),
        fingerprint(sketch(F.col("own"))).alias("fingerprint"), fingerprint(sketch(F.col("edit"))).alias("edited_fingerprint"),
    )
    near = [_shared(*(F.coalesce(f"only_{side}_{k}", F.lit(0)) for side in "ab"), F.col("size")) for k in (0, 1)]
    return sketched.join(found, "row", "left").select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near[0].alias("near_edited"), near[1].alias("near_next")
    )
