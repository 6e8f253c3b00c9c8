"""Drop lines that an earlier document already holds.

Boilerplate, licence lines and copied paragraphs recur across documents. The
hashes of all lines seen so far lie in sorted runs, grouped into levels. Each new
batch of documents is merged against the runs to tell which of its lines are new,
and adds those as a run of its own. Once a level holds `RUNS_OF_A_LEVEL` runs they
are merged into one run of the next level, so a batch never meets many of them.

A run is a table that is bucketed and sorted by line hash: meeting it shuffles the
batch alone. Everything is a column expression, a join or an aggregate.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.sources.store import StageStore

GAPS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter lines, without the white space around them, stay wherever they are.
LEAST_CHARACTERS = 10
#: Ranges of ids that a whole table is added in.
BATCHES = 4
RUNS_OF_A_LEVEL = 3
HASH = ["high", "low"]
#: Stands for a null id, so that documents without one come last.
NO_ID = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space around them and the case of A to Z do not count."""
    bare = F.btrim(line, F.lit(GAPS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class SeenLines:
    """Hashes of every line seen so far, each with the smallest document id that holds it."""

    def __init__(self, spark: SparkSession, store: StageStore):
        self.spark, self.store = spark, store
        self.levels: list[list[tuple[str, str]]] = []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> tuple[str, str]:
        """A new run: the name of its table, and its folder."""
        name = f"seen_lines_{uuid.uuid4().hex}"
        path = self.store.path(name)
        rows.repartition(self.buckets, *HASH).write.option("path", path).bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(name)
        return name, path

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (high, low, document); its documents must follow all earlier ones."""
        fresh = lines.groupBy(*HASH).agg(F.min("document").alias("document"))
        for name, _ in [run for level in self.levels for run in level]:
            fresh = fresh.join(self.spark.table(name), HASH, "left_anti")
        self._keep(self._write(fresh), 0)

    def _keep(self, run: tuple[str, str], level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS_OF_A_LEVEL:
            merged = self._write(reduce(DataFrame.unionByName, [self.spark.table(name) for name, _ in self.levels[level]]))
            for name, _ in self.levels[level]:
                self.spark.sql(f"DROP TABLE {name}")
            self.levels[level] = []
            self._keep(merged, level + 1)

    def first_holders(self) -> DataFrame:
        """(high, low, document) of every line seen."""
        return self.spark.read.schema("high long, low long, document long").parquet(*[path for level in self.levels for _, path in level])

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay with the store."""
        for name, _ in [run for level in self.levels for run in level]:
            self.spark.sql(f"DROP TABLE {name}")


def _id_ranges(docs: DataFrame) -> Column:
    """The batch of each document: ranges of ids with about as many documents each."""
    cuts = docs.approxQuantile("document", [k / BATCHES for k in range(1, BATCHES)], 0.01)
    return reduce(lambda total, cut: total + (F.col("document") > F.lit(int(cut))).cast("int"), cuts, F.lit(0))


def drop_seen_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`row`, each document with all its columns, then n_lines, n_dropped and `kept`, its text without the lines dropped.

    Of the documents that share a line of at least `LEAST_CHARACTERS`, the one with
    the smallest id keeps it, as often as it has it; the others lose it wherever it
    stands. Rows with one id count as one document, which may repeat its own lines,
    and so do all rows without an id, which come last. A null or empty text is one
    empty line. A repeated row gives a repeated result row. Other columns pass
    through in `row`, whatever their names.
    """
    spark = docs.sparkSession
    store = StageStore.fresh(spark, "seen-lines")
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = docs.select(
        F.struct("*").alias("row"), text.alias("text"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("document"), F.xxhash64(text).alias("version"),
    )
    key = line_key(F.col("line"))
    lines = named.select("document", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).select(
        "document", "version", "place", key.alias("key")
    ).where(F.char_length("key") >= LEAST_CHARACTERS)
    lines = lines.select("document", "version", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))
    lines = store.write("lines", lines.withColumn("batch", _id_ranges(named.select("document"))), ["batch"])

    seen = SeenLines(spark, store)
    for batch in range(BATCHES):
        seen.add(lines.where(F.col("batch") == batch).select(*HASH, "document"))
    dropped = lines.join(seen.first_holders(), [*HASH, "document"], "left_anti")
    places = store.write("places", dropped.groupBy("document", "version").agg(F.sort_array(F.collect_set("place")).alias("places")))
    seen.close()

    # One character for each line up to the last one dropped: 1 drops it.
    gap = lambda place, k: F.repeat(F.lit("0"), place - F.coalesce(F.get("places", k - 1), F.lit(-1)) - 1)
    marks = places.select("document", "version", F.size("places").alias("dropped"), F.array_join(F.transform("places", lambda p, k: F.concat(gap(p, k), F.lit("1"))), "").cast("binary").alias("marks"))
    stays = lambda line, k: F.substring("marks", k + 1, 1) != F.lit(b"1")
    return named.join(marks, ["document", "version"], "left").select(
        "row",
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n", -1), stays), "\n")).alias("kept"),
    )
