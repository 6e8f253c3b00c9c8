"""Near-duplicate texts by an exact similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. The join finds every such link up to connectivity:
it returns each text's component, not the pairs, whose number would grow with
the square of a group of copies.

Method, a grouped prefix join. All shingles stand in one global order, frequent
ones last. Two sets that are similar enough share several shingles of their
prefixes, a little over a quarter of each. Texts with identical prefixes and sizes
collapse into one group. Pairs of groups that share too few prefix shingles for their
sizes are dropped. The rest form clusters; there, groups expand to their members'
whole sets, which are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.llm.components import components
from factorflow.llm.sizes import broadcast_up_to
from factorflow.llm.text_batches import mix, words
from factorflow.sources.store import StageStore

SHINGLE_WORDS = 5
PERCENT = 75
#: Shingles put last in the global order: at most so many, the most frequent ones.
FREQUENT = 1 << 17
#: Prefixes are longer than needed by so many percent of a set, so that similar sets share several shingles of them.
SPARE_PERCENT = 4
#: Blocks of groups that share a shingle: up to this size every pair of groups is counted.
SMALL_BLOCK = 8
#: Shingles of one part of a cluster, and what a smaller set counts as; a tile holds two parts at most.
PART_WEIGHT = 1 << 18
LEAST_WEIGHT = 128
#: Texts of a large cluster that all of its parts are compared with.
PIVOTS = 16
#: Tables of texts up to so many rows are broadcast. The driver holds these whole, some 100 bytes a row and more while it builds them.
BROADCAST_ROWS = 250_000

_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle, an empty one none."""
    for w in words(column, lower=True):
        hashes = w.hashes()
        full = max(len(hashes) - SHINGLE_WORDS + 1, 0)
        rolled = np.zeros(full, np.uint64)
        for k, place in enumerate(_PLACES):
            rolled += hashes[k : k + full] * place
        rolled = mix(rolled).view(np.int64)
        for a, b in zip(w.of_text[:-1], w.of_text[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((hashes[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that more than one text of a batch has, with the number of those texts."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *sets]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values[counts > 1]), pa.array(counts[counts > 1])], ["shingle", "texts"])


def frequent_shingles(docs: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """The `most` shingles that most texts share, rarest first.

    Counts leave out a shingle that only one text of a batch has. They set the
    global order alone: any order gives the same links, a good one gives fewer
    groups to compare.
    """
    counts = docs.select("text").mapInArrow(_repeated_shingles, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = counts.where("texts > 2").orderBy(F.desc("texts"), "shingle").limit(most).toArrow()
    return np.asarray(top["shingle"].to_numpy()[::-1], np.int64)


def _prefixes(frequent: np.ndarray):
    order = np.argsort(frequent)
    known = frequent[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes = [], [], []
            for s in shingle_sets(batch.column("text")):
                n = len(s)
                sizes.append(n)
                if not n:
                    keys.append((0, 0))
                    prefixes.append(s)
                    continue
                at = np.minimum(np.searchsorted(known, s), max(len(known) - 1, 0))
                common = known[at] == s if len(known) else np.zeros(n, bool)
                prefix = s[~common]
                take = min(n, n + (-PERCENT * n // 100) + 1 + SPARE_PERCENT * n // 100)
                if len(prefix) < take:
                    prefix = np.concatenate([prefix, frequent[np.sort(order[at[common]])]])
                prefix = prefix[:take]
                keys.append(tuple(int(mix(x.view(np.uint64)).sum().view(np.int64)) for x in (s, prefix)))
                prefixes.append(prefix)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array([k[0] for k in keys], pa.int64()),
                 pa.array([k[1] for k in keys], pa.int64()), _list_array(prefixes)],
                ["id", "n_shingles", "set_key", "prefix_key", "prefix"],
            )

    return run


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("tiles"), batch.column("id"), _list_array(list(shingle_sets(batch.column("text"))))], ["tiles", "id", "shingles"]
        )


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join every pair of similar sets, at most one fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    values, index = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(index, minlength=len(values)) > 1
    keep = shared[index]
    column, owner = (np.cumsum(shared) - 1)[index[keep]], owner[keep]
    common = np.zeros((len(sets), len(sets)), np.float32)
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    columns = int(shared.sum())
    step = max(1, min(columns, max(64, 4_000_000 // len(sets))))
    for low in range(0, columns, step):
        a, b = np.searchsorted(column, [low, low + step])
        part = np.zeros((len(sets), step), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    near = np.zeros((len(sets), len(sets)), bool)
    for row in range(len(sets)):
        near[row] = (100 + PERCENT) * common[row].astype(np.int64) >= PERCENT * (sizes[row] + sizes)
    links, left = [], np.ones(len(sets), bool)
    while left.any():
        root = int(np.argmax(left))
        reached = np.zeros(len(sets), bool)
        reached[root] = True
        edge = reached.copy()
        while edge.any():
            edge = near[edge].any(axis=0) & ~reached
            reached |= edge
        links += [(root, int(k)) for k in np.flatnonzero(reached) if k != root]
        left &= ~reached
    return links


def _links_of_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each tile, of rows sorted by tile, then id."""
    ids: list[int] = []
    sets: list[np.ndarray] = []
    tile = None

    def done() -> pa.RecordBatch:
        pairs = [(ids[a], ids[b]) for a, b in linked(sets)] if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        shingles = batch.column("shingles")
        values, offsets = shingles.values.to_numpy(), shingles.offsets.to_numpy()
        for k, (t, i) in enumerate(zip(batch.column("tile").to_pylist(), batch.column("id").to_pylist())):
            if t != tile:
                yield done()
                ids, sets, tile = [], [], t
            if not ids or ids[-1] != i:
                ids.append(i)
                sets.append(np.array(values[offsets[k] : offsets[k + 1]]))
    yield done()


def _edges(prefixes: DataFrame, store: StageStore) -> DataFrame:
    """(a, b) of groups that may hold similar sets, connecting every two groups that do.

    Two similar sets share at least as many shingles of their prefixes as their
    overlap needs beyond what lies outside both (`need`). Shingles of small blocks are
    counted for each pair. A pair that shares none of those shares shingles of large
    blocks alone; each of its sets then has at least its `spare` shingles there.
    """
    block = Window.partitionBy("shingle")
    blocks = store.write(
        "blocks",
        prefixes.select("group_id", "n_shingles", (F.col("n_shingles") - F.size("prefix")).alias("rest"), F.explode("prefix").alias("shingle"))
        .withColumn("groups", F.count("*").over(block))
        .where("groups > 1"),
    )
    large = blocks.where(F.col("groups") > SMALL_BLOCK)
    in_large = store.write("in-large", large.groupBy("group_id").agg(F.count("*").alias("in_large")))
    small = blocks.where(F.col("groups") <= SMALL_BLOCK)
    a, b = small.alias("a"), small.alias("b")
    fits = (F.least("a.n_shingles", "b.n_shingles") * 100 >= PERCENT * F.greatest("a.n_shingles", "b.n_shingles")) & (F.col("a.group_id") < F.col("b.group_id"))
    overlap = F.ceil(PERCENT * (F.col("a.n_shingles") + F.col("b.n_shingles")) / (100 + PERCENT))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits).groupBy(F.col("a.group_id").alias("a"), F.col("b.group_id").alias("b")).agg(
        F.count("*").alias("shared"), F.max(overlap - F.greatest("a.rest", "b.rest")).alias("need")
    )
    for side in ("a", "b"):
        met = met.join(in_large.select(F.col("group_id").alias(side), F.col("in_large").alias(f"{side}_large")), side, "left")
    met = met.where("shared + least(coalesce(a_large, 0), coalesce(b_large, 0)) >= need").select("a", "b")
    spare = F.greatest(F.lit(1), F.floor(F.col("n_shingles") * SPARE_PERCENT / 100))
    weighty = large.join(in_large, "group_id").where(F.col("in_large") >= spare)
    hubs = weighty.groupBy("shingle").agg(F.min("group_id").alias("b"))
    return met.unionByName(weighty.join(hubs, "shingle").select(F.col("group_id").alias("a"), "b").distinct())


def _links(texts: DataFrame, tiles: DataFrame, store: StageStore, name: str) -> DataFrame:
    """(a, b) that join all similar texts of each tile; a text's shingles are sent once to each of its tiles."""
    of_text = store.write(f"{name}-tiles", tiles.groupBy("id").agg(F.collect_set("tile").alias("tiles")))
    sets = texts.join(broadcast_up_to(of_text, BROADCAST_ROWS), "id").select("tiles", "id", "text").mapInArrow(_whole_sets, "tiles array<long>, id long, shingles array<long>")
    sent = sets.select(F.explode("tiles").alias("tile"), "id", "shingles").repartition("tile").sortWithinPartitions("tile", "id")
    return store.write(name, sent.mapInArrow(_links_of_tiles, "a long, b long"))


def _part(salt: int, weight: str) -> Column:
    """Which part of its cluster a text is in, all parts together weighing `weight`."""
    return F.pmod(F.xxhash64(F.lit(salt), "id"), F.ceil(F.col(weight) / PART_WEIGHT))


def _similar(texts: DataFrame, members: DataFrame, edges: DataFrame, store: StageStore) -> DataFrame:
    """(a, b) that join all similar texts, given the edges between their groups.

    Most clusters of groups fit one tile. A larger one is cut into parts. Each part is
    compared within itself and with a few pivots that all parts share, which joins
    copies of one text across parts. Whatever is then still outside the cluster's
    largest component is compared with the whole cluster.
    """
    clusters = components(edges, store, "clusters").withColumnsRenamed({"node": "group_id", "component": "cluster"})
    several = members.groupBy("group_id").count().where("count > 1").select("group_id")
    clusters = clusters.unionByName(several.join(clusters, "group_id", "left_anti").withColumn("cluster", F.col("group_id")))
    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT))
    placed = store.write("placed", members.join(clusters, "group_id").select("cluster", "id", weight.alias("weight")))
    total = placed.groupBy("cluster").agg(F.sum("weight").alias("total"))
    placed = store.write("parts", placed.join(total, "cluster").withColumn("part", _part(0, "total")))
    tile = lambda *what: F.xxhash64(*what).alias("tile")
    large = placed.where(F.col("total") > PART_WEIGHT)
    draw = Window.partitionBy("cluster").orderBy(F.xxhash64(F.lit(1), "id"), "id")
    pivots = large.withColumn("draw", F.row_number().over(draw)).where(F.col("draw") <= PIVOTS)
    spread = pivots.select("cluster", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("total") / PART_WEIGHT) - 1)).alias("part"))
    links = _links(texts, placed.select(tile("cluster", "part"), "id").unionByName(spread.select(tile("cluster", "part"), "id")), store, "links")
    if large.isEmpty():
        return links

    found = components(links, store, "joined")
    joined = store.write("joined", large.join(found, large.id == found.node, "left").select(large["*"], F.coalesce("component", "id").alias("component")))
    sizes = joined.groupBy("cluster", "component").count()
    main = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = joined.join(main, "cluster").where("component <> main").select("cluster", "id", "weight", "total")
    left = outside.groupBy("cluster").agg(F.sum("weight").alias("left"))
    outside = store.write("outside", outside.join(left, "cluster").withColumn("slice", _part(2, "left")))
    slices = outside.select("cluster", "slice").distinct()
    every = large.join(slices, "cluster").select(tile(F.lit(3), "cluster", "slice", "part"), "id")
    again = outside.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("total") / PART_WEIGHT) - 1)))
    return links.unionByName(_links(texts, every.unionByName(again.select(tile(F.lit(3), "cluster", "slice", "part"), "id")), store, "far-links"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's shingle count and component of near duplicates.

    Returns `id_column`, n_shingles and component_id, the smallest id that links
    reach. Words are split at ASCII white space and folded from A-Z to a-z. A text
    of one to four words is one shingle. Null, empty and blank texts have no
    shingle and link with nothing; a null id stays alone. A repeated row gives a
    repeated result row. Other columns are ignored, whatever their names.
    """
    store = StageStore.fresh(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    frequent = frequent_shingles(texts)
    sets = store.write("sets", texts.mapInArrow(_prefixes(frequent), "id long, n_shingles long, set_key long, prefix_key long, prefix array<long>"))
    named = sets.where("n_shingles > 0 AND id IS NOT NULL")
    same = ["n_shingles", "prefix_key"]
    members = store.write("variants", named.groupBy(*same, "set_key").agg(F.min("id").alias("id")).withColumn("group_id", F.min("id").over(Window.partitionBy(*same))))
    heads = members.where("id = group_id").select("id")
    copies = store.write("copies", named.select("id").join(heads, "id", "left_anti"))
    prefixes = named.join(broadcast_up_to(copies, BROADCAST_ROWS), "id", "left_anti").withColumnRenamed("id", "group_id")
    links = _similar(texts, members, _edges(prefixes, store), store)
    found = components(links, store, "found")
    joined = members.join(found, members.id == found.node, "left").select(*same, "set_key", F.coalesce("component", "id").alias("component_id"))
    keyed = sets.select("id", *same, "set_key", F.col("id").isNotNull().alias("named"))
    joined = joined.withColumn("named", F.lit(True))
    return keyed.join(joined, [*same, "set_key", "named"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
