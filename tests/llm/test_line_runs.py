"""Dropping repeated lines, against a plain version on small rows that are made up for the test."""

import pytest

from factorflow.llm import line_runs
from factorflow.sources.store import StageStore

LICENCE, OTHER = "All rights are reserved here", "Élan vital und Überfluss"
TEXTS = [
    (4, f"own text of four\n{LICENCE}\n{LICENCE}\nshort"), (1, f"  {LICENCE.upper()}\t\nshort\n{OTHER}"), (9, f"{LICENCE}\n{LICENCE}"),
    (5, None), (6, ""), (7, "\n\n"), (8, f"{OTHER}\n{OTHER.upper()}"), (2, "1234567890\n123456789"), (3, "123456789\n1234567890"),
    (10, "\n".join(f"line number {k % 7000}" for k in range(20_000))), (11, "\n".join(f"line number {k}" for k in range(6999, 7003))),
]
UNNAMED = [(None, f"{LICENCE}\nnobody else has this line"), (None, "nobody else has this line\nshort")]
FOLD = str.maketrans({c: c.lower() for c in line_runs.UPPER})


def plain(rows):
    key = lambda line: line.strip(line_runs.GAPS).translate(FOLD)
    order = lambda k: (k is None, k or 0)
    first = {}
    for k, text in sorted(rows, key=lambda r: order(r[0])):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), k)
    out = []
    for k, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == k]
        out.append((k, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(docs):
    return sorted((tuple(r) for r in line_runs.drop_seen_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()), key=str)


@pytest.mark.parametrize("rows", [TEXTS, TEXTS + UNNAMED, [*TEXTS, TEXTS[0], TEXTS[2], TEXTS[2]], TEXTS[:1], []])
def test_the_first_document_keeps_a_shared_line(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(docs) == plain(rows)


def test_clashing_columns_pass_through(spark):
    docs = spark.createDataFrame([(1, LICENCE, 5, "x", "y"), (2, LICENCE, 6, "x", "y")], "doc_id long, text string, document int, kept string, row string")
    rows = line_runs.drop_seen_lines(docs).select("row.document", "row.kept", "kept").collect()
    assert sorted(map(tuple, rows)) == [(5, "x", LICENCE), (6, "x", "")]


def test_batches_meet_few_runs_however_many_there_are(spark):
    seen = line_runs.SeenLines(spark, StageStore.fresh(spark, "many-batches"))
    for batch in range(10):
        rows = [(line % 40, 0, batch * 100 + line % 3) for line in range(batch, batch + 12)]
        seen.add(spark.createDataFrame(rows, "high long, low long, document long"))
        assert all(len(level) < line_runs.RUNS_OF_A_LEVEL for level in seen.levels)
    first = {}
    for batch in range(10):
        for line in range(batch, batch + 12):
            first[line] = min(first.get(line, 10**9), batch * 100 + line % 3)
    assert {r["high"]: r["document"] for r in seen.first_holders().collect()} == first
    assert len(seen.levels) == 3
    seen.close()
