"""Language of web pages from several kinds of evidence.

Text likelihoods come from byte trigram counts of documents of known language.
They are combined, by Bayes' rule, with the language that the page's markup
declares, its address suffix, and a prior of its host. Host priors are counted
over all pages and smoothed in steps: a host leans on its site, a site on the
whole web, the more the fewer pages it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorflow.llm.sizes import broadcast_up_to
from factorflow.llm.text_batches import slices
from factorflow.sources.store import StageStore

CELLS = 1 << 13
#: How many trigrams count as one independent observation.
TRIGRAMS_PER_OBSERVATION = 20
#: Chance that a declared language is the page's.
DECLARED_RIGHT = 0.9
#: Pages that a host's or site's own counts must outweigh.
SMOOTHING = 5.0
BROADCAST_ROWS = 1_000_000


def _trigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first, last, cells of all trigrams of lower-case bytes, and where each text's begin."""
    for first, last, data, bounds in slices(column):
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        cells = (((data[:-2] * np.uint32(66049) + data[1:-1] * np.uint32(257) + data[2:]) * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64)
        valid = np.ones(len(cells), bool)
        for k in (1, 2):  # trigrams that reach into the next text
            ends = bounds[1:] - k
            valid[ends[(ends >= 0) & (ends < len(cells))]] = False
        at = np.flatnonzero(valid)
        yield first, last, cells[at], np.searchsorted(at, bounds)


def _count(languages: list[str]):
    places = {lang: k for k, lang in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([places[x] for x in batch.column("lang").to_pylist()], np.int64)
            for first, last, cells, bounds in _trigrams(batch.column("text")):
                found, n = np.unique(np.repeat(own[first:last], np.diff(bounds)) * CELLS + cells, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found // CELLS), pa.array(found % CELLS), pa.array(n)], ["lang", "cell", "n"])

    return run


def learn_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Every language of the documents, and the log-likelihood of each trigram cell in each."""
    known = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    counts = np.ones((len(languages), CELLS))
    rows = known.mapInArrow(_count(languages), "lang long, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # at most CELLS rows for each language
    counts[table["lang"].to_numpy(), table["cell"].to_numpy()] += table["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)) if languages else counts


def _likelihoods(model: np.ndarray):
    def likelihoods(texts: pa.Array) -> pa.Array:
        out = [np.zeros((0, len(model)))]
        for _, _, cells, bounds in _trigrams(texts):
            sums = np.concatenate([np.zeros((len(model), 1)), np.cumsum(model[:, cells], axis=1)], axis=1)
            out.append((sums[:, bounds[1:]] - sums[:, bounds[:-1]]).T / TRIGRAMS_PER_OBSERVATION)
        values = np.concatenate(out)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(model), pa.int32()), pa.array(values.ravel()))

    return F.arrow_udf(likelihoods, "array<double>")


def visible_text(html: Column) -> Column:
    """The page without scripts, styles, comments, tags and character references."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#a-z0-9]+;", " ")


def _normalised(logs: Column) -> Column:
    """Probabilities from their unscaled logarithms."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _each(n: int, value: Callable[[Column], Column]) -> Column:
    """An array of `value` for each place of a language."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), value)


def _smoothed(pages: DataFrame, key: str, n: int, parent: str) -> DataFrame:
    """Per value of `key`: the shares of languages among its pages, `SMOOTHING` pages like its parent's added."""
    sums = F.array(*[F.sum(F.get("belief", F.lit(k))) for k in range(n)]).alias("sums")
    counted = pages.groupBy(key).agg(sums, F.count("*").alias("pages"), F.any_value(parent).alias("parent"))
    shares = F.zip_with("sums", "parent", lambda own, above: (own + SMOOTHING * above) / (F.col("pages") + SMOOTHING))
    return counted.select(F.col(key).alias(f"{key}_key"), shares.alias(f"{key}_prior"))


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The likeliest language of every page.

    Returns `id_column`, lang, probability, text_lang, the choice of the text alone,
    and declared, the markup's language if it is a known one. A page without text,
    address and declaration gets the commonest language; without known languages
    lang is null. Repeated rows give repeated results; other columns are ignored.
    """
    n = len(languages)
    if not n:
        return pages.select(F.col(id_column), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"), F.lit(None).cast("string").alias("declared"))
    store = StageStore.fresh(pages.sparkSession, "languages")
    html, names = F.coalesce(F.col(html_column), F.lit("")), F.array(*map(F.lit, languages))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    read = pages.select(
        F.col(id_column).alias("id"), host.alias("host"), F.substring_index(host, ".", -2).alias("site"), F.substring_index(host, ".", -1).alias("suffix"),
        F.when(F.array_contains(names, declared), declared).alias("declared"), _likelihoods(model)(visible_text(html)).alias("text"),
    )
    right = lambda lang: F.when(F.col("declared") == lang, DECLARED_RIGHT).when(F.col("declared").isNotNull(), (1 - DECLARED_RIGHT) / max(n - 1, 1)).otherwise(1.0)
    page = F.zip_with("text", names, lambda likelihood, lang: likelihood + F.log(right(lang)))
    seen = store.write("pages", read.withColumn("page", page).withColumn("belief", _normalised(F.col("page"))))

    web = seen.select(*(F.sum(F.get("belief", F.lit(k))) for k in range(n)), F.count("*")).first()
    overall = [((web[k] or 0) + SMOOTHING / n) / (web[n] + SMOOTHING) for k in range(n)]
    whole = seen.withColumn("web", F.array(*map(F.lit, overall)))
    sites = store.write("sites", _smoothed(whole, "site", n, "web"))
    of_site = whole.join(broadcast_up_to(sites, BROADCAST_ROWS), F.col("site") == F.col("site_key"))
    hosts = store.write("hosts", _smoothed(of_site, "host", n, "site_prior"))
    suffixes = store.write("suffixes", _smoothed(whole, "suffix", n, "web"))
    joined = whole.join(broadcast_up_to(hosts, BROADCAST_ROWS), F.col("host") == F.col("host_key")).join(broadcast_up_to(suffixes, BROADCAST_ROWS), F.col("suffix") == F.col("suffix_key"))
    # the suffix counts by how much it shifts the web's shares: its likelihood under each language
    fused = _each(n, lambda k: F.get("page", k) + F.log(F.get("host_prior", k)) + F.log(F.get("suffix_prior", k) / F.get("web", k)))
    final = joined.withColumn("found", _normalised(fused))
    best = lambda a: F.get(names, (F.array_position(a, F.array_max(a)) - 1).cast("int"))
    return final.select(F.col("id").alias(id_column), best(F.col("found")).alias("lang"), F.round(F.array_max("found"), 6).alias("probability"), best(F.col("text")).alias("text_lang"), "declared")
