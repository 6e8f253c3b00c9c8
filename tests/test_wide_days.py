"""Positions and medians within wide days, against plain Python."""

import random
import statistics

import pytest

from factorflow.operators.wide_days import medians, number_rows


def made_up_rows():
    """Three days: many rows of which a third share one value, a few rows, and one without values."""
    rng = random.Random(5)
    rows = [(1, f"s{i:04d}", 7.5 if i % 3 == 0 else rng.uniform(-50, 200), float(i % 4)) for i in range(1001)]
    rows += [(2, f"s{i:04d}", float(i), None) for i in range(4)] + [(3, "s0001", None, None), (3, None, None, None)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_rows(), "day int, symbol string, x double, y double").repartition(5)


@pytest.mark.parametrize("slices", [2, 32])
def test_rows_are_numbered_in_order(table, slices):
    found = sorted((r.row_num, r.day, r.symbol) for r in number_rows(table, "day", "symbol", slices=slices).collect())
    order = sorted(((day, symbol) for day, symbol, *_ in made_up_rows()), key=lambda r: (r[0], r[1] or ""))
    assert found == [(n, *row) for n, row in enumerate(order, 1)]


def test_medians_are_exact(table):
    found = {r.day: (r.x, r.y) for r in medians(table, ["x", "y"], ["day"], accuracy=50).collect()}
    values = lambda day, at: [row[at] for row in made_up_rows() if row[0] == day and row[at] is not None]
    found.pop(3, None)
    assert found == {1: (statistics.median(values(1, 2)), statistics.median(values(1, 3))), 2: (1.5, None)}


def test_medians_are_exact_at_every_size(spark):
    rng = random.Random(8)
    groups = {n: [rng.choice([rng.uniform(-9, 9), 1.0]) for _ in range(n)] for n in [*range(1, 60), 99, 100, 101, 150, 2000]}
    rows = [(n, x) for n, xs in groups.items() for x in xs]
    table = spark.createDataFrame(rows, "day int, x double").repartition(7)
    found = {r.day: r.x for r in medians(table, ["x"], ["day"], accuracy=50).collect()}
    assert found == pytest.approx({n: statistics.median(xs) for n, xs in groups.items()}, rel=1e-15)


def test_no_window_holds_a_whole_day(table):
    plan = number_rows(table, "day", "symbol")._jdf.queryExecution().executedPlan().toString()
    assert "row_number" in plan
    for line in plan.splitlines():
        if "row_number()" in line and "Window [" in line:
            assert "_slice" in line
