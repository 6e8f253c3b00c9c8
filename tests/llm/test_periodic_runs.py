"""Periodic runs, against a plain search on small texts that are made up for the test."""

import random

import pyarrow as pa
import pytest

from factorflow.llm import periodic_runs, queries


def plain(words):
    """Every maximal stretch of four or more smallest periods, found period by period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(part[k:] == part[:-k] for k in range(1, period))
            if end > start and len(part) >= max(6, 4 * period) and not smaller:
                found.append((start, len(part), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_random_repetitions_are_found_exactly():
    draw = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(4):
            words = []
            while len(words) < draw.randint(0, 150):
                root = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(1, draw.choice([2, 5, 12, 30])))
                words += (root * draw.randint(1, 9))[: draw.randint(1, 200)]
            texts.append(" ".join(words))
        assert list(periodic_runs._runs_of_texts(pa.array(texts))) == [plain(t.split()) for t in texts]


def test_doubling_a_text_about_doubles_the_time():
    import time

    def seconds(n):
        text = pa.array([" ".join(["one two three"] * n + [f"w{k}" for k in range(3 * n)])])
        start = time.perf_counter()
        assert list(periodic_runs._runs_of_texts(text)) == [[(0, 3 * n, 3)]]
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(200_000) < 8 * seconds(100_000)


@pytest.mark.parametrize("text, kept", [(None, ""), ("", ""), (" \n", ""), ("a b", "a b"), ("x  a b a b\na b a b y", "x a b y"), ("é é é é é é", "é")])
def test_a_run_keeps_its_first_period(spark, text, kept):
    docs = spark.createDataFrame([(1, text, "r"), (1, text, "r"), (None, text, "r")], "doc_id long, text string, runs string")
    assert [r["collapsed"] for r in periodic_runs.find_runs(docs).collect()] == [kept] * 3


def test_the_report_names_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 6 + "d " * 6), (2, "no run")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.run_report(docs).collect()}
    assert tuple(rows[1])[1:6] == (3, 8, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert queries.run_report(docs.limit(0)).collect() == []
