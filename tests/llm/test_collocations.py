"""Collocations, against a plain count on small texts that are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from factorflow.llm import collocations

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if count[p[i : i + k]] <= a}
        rows = []
        for p in phrases.keys() - inside:
            a = phrases[p]
            score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), a, count[p[:k]], count[p[k:]], total[lang], score))
        out += [(lang, rank + 1, r[2].decode(), *r[3:]) for rank, r in enumerate(sorted(rows)[:top])]
    return sorted(out)


def texts():
    draw = random.Random(3)
    fixed = ["New York City", "über alles", "a a a a a a a", "of the", "Élan. vital", "x,y z\x0bq"]
    line = lambda: " ".join(draw.choice([*fixed, "one", "two", "three", "\t", "the"]) for _ in range(30))
    return [(draw.choice(["en", "de", None]), line()) for _ in range(200)] + [("en", None), ("en", ""), ("fr", "rare words only")]


@pytest.mark.parametrize("least, top", [(3, 2000), (40, 5)])
def test_ranks_match_a_plain_count(spark, least, top, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_ENTRIES", 50)
    docs = spark.createDataFrame(texts(), "lang string, text string").repartition(3)
    found = collocations.mine_collocations(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == plain(texts(), least, top)


def test_long_texts_hand_on_their_counts_in_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_ENTRIES", 500)
    draw = random.Random(4)
    rows = [("en", " ".join(f"w{int(draw.paretovariate(0.7)) % 3000}" for _ in range(90_000))) for _ in range(2)]
    found = collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string").coalesce(1))
    assert sorted(map(tuple, found.collect())) == plain(rows, 100, 2000)


def test_no_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([("en", "red car " * 9, "x", 1)], "lang string, text string, phrase string, count int")
    assert [r["phrase"] for r in collocations.mine_collocations(docs, least=9).collect()] == [r[2] for r in plain([("en", "red car " * 9)], 9, 99)]
    assert collocations.mine_collocations(docs.limit(0)).collect() == []


def test_scores_beyond_64_bits_are_exact(spark):
    exact = spark.range(1).selectExpr("(CAST(3000000000007 AS DECIMAL(38,0)) * CAST(9000000000000011 AS DECIMAL(38,0)) * 1000) DIV (CAST(3000000000009 AS DECIMAL(38,0)) * CAST(5000000000007 AS DECIMAL(38,0))) AS x")
    assert exact.first()[0] == 3000000000007 * 9000000000000011 * 1000 // (3000000000009 * 5000000000007)


def test_only_words_of_leading_phrases_are_spelled(spark, monkeypatch):
    asked, names = [], collocations._names_of_words
    monkeypatch.setattr(collocations, "_names_of_words", lambda wanted: asked.append(wanted) or names(wanted))
    docs = spark.createDataFrame([("en", f"a{k} b{k}.") for k in range(20) for _ in range(3 + k)], "lang string, text string")
    assert [r["phrase"] for r in collocations.mine_collocations(docs, least=2, top=1).collect()] == ["a0 b0"]
    assert sum(int(np.bitwise_count(wanted).sum()) for wanted in asked) == 2


def test_rows_sent_grow_with_the_texts_not_with_frequent_phrases_times_tasks(spark, monkeypatch):
    """Four times the texts, in four times the tasks, with four times the frequent phrases."""

    def rows_sent(tasks, phrases):
        text = " ".join(f"a{k % phrases} b{k % phrases}." for k in range(4000))
        rows = [("en", text)] * (tasks - 1) + [("en", text + " first of all." * 2)]
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, tasks), "lang string, text string")
        sent, send = [], type(docs).mapInArrow
        with monkeypatch.context() as patch:
            patch.setattr(type(docs), "mapInArrow", lambda *given: sent.append(send(*given)) or sent[-1])
            found = collocations.mine_collocations(docs, least=2, top=1).collect()
        assert sorted(map(tuple, found)) == plain(rows, 2, 1)
        return sum(frame.count() for frame in sent)

    assert rows_sent(8, 4000) <= 5 * rows_sent(2, 1000)
