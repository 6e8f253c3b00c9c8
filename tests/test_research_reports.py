"""Gaps, attribution, luck and walk-forward reports against plain loops over the same tables."""

import datetime as dt
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from factorflow.operators import attribution, costs, coverage, luck, walk_forward
from factorflow.operators.industry import with_industry
from factorflow.plans import jobs
from factorflow.plans.pipeline import Pipeline
from factorflow.sources.store import StageStore
from oracle import data_dir

DAY = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, data_dir("odd"), store=StageStore.fresh(spark, "research-tests"), commit_stages=True)


def test_each_gap_has_its_cause(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    index = table([(DAY(k),) for k in (0, 1, 2, 3, 4, 7)], "trade_date date")
    universe = table([("000001",), ("000002",)], "code string")
    bars = table([("000001", DAY(2))], "ts_code string, trade_date date")
    text = lambda k: DAY(k).strftime("%Y%m%d")
    log = [
        (1, "daily_bars", "ok", "1", text(0), text(1)), (2, "daily_bars", "empty", "000001", text(1), text(3)),
        (3, "daily_bars", "error", "1", text(4), text(7)), (4, "live_bars", "ok", "1", text(4), text(7)),
        (5, "daily_bars", "ok", "1", text(4), "20240230"), (6, "daily_bars", None, "1", text(4), text(7)),
    ]
    landed = table([(1, "NaT"), (1, text(0)), (2, text(1))], "extract_id long, date string")
    log = table([*log, *log], "extract_id long, feed string, status string, symbol string, range_start string, range_end string")
    found = coverage.missing_bars(bars, universe, index, log, landed, DAY(0), DAY(9)).collect()
    assert sorted(map(tuple, found)) == [
        ("000001", DAY(0), DAY(0), 1, "rejected"), ("000001", DAY(1), DAY(1), 1, "no vendor bar"), ("000001", DAY(3), DAY(3), 1, "no vendor bar"),
        ("000001", DAY(4), DAY(7), 2, "not fetched"), ("000002", DAY(0), DAY(7), 6, "not fetched"),
    ]


def test_gaps_and_bars_fill_the_calendar(spark, pipe):
    gaps = jobs.missing_bars(spark, data_dir("odd")).toPandas()
    days = {r[0] for r in pipe.index_bars.select("trade_date").collect()}
    traded = sum(r[0] in days for r in pipe.bars.select("trade_date").collect())
    assert gaps.days.sum() + traded == len(days) * pipe.universe.count()
    assert gaps.apply(lambda r: sum(r.first_day <= d <= r.last_day for d in days) == r.days, axis=1).all()
    assert not gaps.duplicated(["ts_code", "first_day"]).any()


def returns(pipe):
    """Per rebalance date but the last: {ts_code: return to the next one}, best rank first."""
    scores = pipe.scores.toPandas().sort_values("rank")
    closes = {c: dict(zip(g.trade_date, g.close)) for c, g in pipe.clean.toPandas().groupby("ts_code")}
    dates = sorted(scores.trade_date.unique())
    return {
        day: {c: closes[c][max(d for d in closes[c] if d <= later)] / closes[c][day] - 1 for c in scores[scores.trade_date == day].ts_code}
        for day, later in zip(dates, dates[1:])
    }


def test_attribution_equals_plain_groups(pipe):
    got = attribution.industry_attribution(pipe.scores, pipe.holdings, pipe.clean, pipe.landed.stock_industry).toPandas()
    industry = {(r.ts_code, r.trade_date): r.industry_code for r in with_industry(pipe.scores, pipe.landed.stock_industry).collect()}
    size = {(r.ts_code, r.trade_date): max(r.total_mv or 0, 0) for r in pipe.clean.collect()}
    rows = {(r.trade_date, None if pd.isna(r.industry_code) else r.industry_code): r for r in got.itertuples()}
    assert len(rows) == len(got) and any(code is None for _, code in rows)
    count = 0
    for day, earned in returns(pipe).items():
        whole, picks = sum(size[c, day] for c in earned), list(earned)[:5]
        for code in {industry[c, day] for c in earned}:
            row, own = rows[day, code], [c for c in earned if industry[c, day] == code]
            count += 1
            held, total = [c for c in own if c in picks], sum(size[c, day] for c in own)
            assert row.portfolio_weight == pytest.approx(0.2 * len(held))
            assert row.market_weight == pytest.approx(total / whole if whole else 0)
            assert row.portfolio_return == pytest.approx(np.mean([earned[c] for c in held])) if held else pd.isna(row.portfolio_return)
            assert row.market_return == pytest.approx(sum(size[c, day] * earned[c] for c in own) / total) if total else pd.isna(row.market_return)
        today = got[got.trade_date == day]
        market = sum(size[c, day] * earned[c] for c in earned) / whole
        assert (today.allocation + today.selection).sum() == pytest.approx(sum(0.2 * earned[c] for c in picks) - market, abs=1e-12)
    assert count == len(got)


def test_luck_equals_every_possible_series(spark):
    # invented growth of five, two and four candidates; the strategy holds the first two
    growth = {DAY(0): [1.3, 0.9, 1.0, 1.2, 0.7], DAY(3): [1.1, 0.8], DAY(6): [1.0, 1.25, 1.5, 0.5]}
    rows = [(d, k + 1, g) for d, each in growth.items() for k, g in enumerate(each)]
    table = spark.createDataFrame(rows, "trade_date date, rank int, growth double")
    got = luck.compare_with_luck(table, top_n=2).orderBy("trade_date").collect()
    for k, row in enumerate(got, 1):
        baskets = [[sum(pair) / 2 for pair in combinations(each, 2)] for each in list(growth.values())[:k]]
        every = np.array([np.prod(series) for series in product(*baskets)])
        own = np.prod([b[0] for b in baskets])
        equal = np.isclose(every, own, rtol=1e-9, atol=0)
        assert row["strategy_growth"] == pytest.approx(own) and row["expected_growth"] == pytest.approx(every.mean())
        assert row["share_beaten"] == pytest.approx(((every < own) & ~equal).mean() + equal.mean() / 2, abs=0.02)
    few = luck.compare_with_luck(table, top_n=5).collect()
    assert [r["share_beaten"] for r in few] == [0.5] * 3


def test_luck_of_the_picks(spark, pipe):
    got = jobs.random_picks_test(spark, data_dir("odd")).toPandas().sort_values("trade_date")
    earned, draw = returns(pipe), np.random.default_rng(3)
    own = expected = 1.0
    series = np.ones(40_000)
    assert list(got.trade_date) == list(earned)
    for row, each in zip(got.itertuples(), earned.values()):
        r = np.array(list(each.values()))
        own, expected = own * (1 + r[:5].mean()), expected * (1 + r.mean())
        series *= 1 + r[draw.random((len(series), len(r))).argsort(axis=1)[:, :5]].mean(axis=1)
        equal = np.isclose(series, own, rtol=1e-9, atol=0)
        assert (row.strategy_growth, row.expected_growth) == (pytest.approx(own), pytest.approx(expected))
        assert row.share_beaten == pytest.approx(((series < own) & ~equal).mean() + equal.mean() / 2, abs=0.02)


def test_walk_forward_uses_earlier_results_only(spark, pipe):
    got = jobs.walk_forward_backtest(spark, data_dir("odd")).toPandas().sort_values("trade_date")
    month = lambda d: (d.year, d.month)
    targets, curves = {}, {}
    for n, every in product((3, 5, 10), (1, 3, 7)):
        holdings = pipe.with_settings(top_n=n, every_days=every).holdings
        targets[n, every] = holdings.toPandas()
        curves[n, every] = dict(costs.value_after_costs(pipe.clean, holdings, pipe.index_bars).select("trade_date", "nav").collect())
    days = sorted(curves[5, 3])

    def in_force(day):
        before = [d for d in days if month(d) < month(day)]
        return min(curves, key=lambda pair: (-round(curves[pair][before[-1]], 4), *pair)) if before else (5, 3)

    held = pd.concat([t[[in_force(d) == pair for d in t.trade_date]] for pair, t in targets.items()])
    want = costs.value_after_costs(pipe.clean, spark.createDataFrame(held), pipe.index_bars).toPandas().sort_values("trade_date")
    assert list(got.trade_date) == list(want.trade_date) == days
    assert [(r.top_n, r.every_days) for r in got.itertuples()] == [in_force(d) for d in days]
    for column in ("nav", "cost", "benchmark_close"):
        np.testing.assert_allclose(got[column], want[column], rtol=1e-9, atol=1e-6)
    assert len({(r.top_n, r.every_days) for r in got.itertuples()}) > 1


def test_months_without_a_value_keep_the_latest_choice(spark):
    curves = [(3, 1, dt.date(2024, 1, 30), 5.0), (3, 1, dt.date(2024, 1, 31), 1.0), (5, 1, dt.date(2024, 1, 31), 2.0), (3, 7, dt.date(2024, 1, 31), 2.0), (3, 3, dt.date(2024, 1, 31), 2.0)]
    curves = spark.createDataFrame(curves, "top_n int, every_days int, trade_date date, nav double")
    holdings = spark.createDataFrame([(dt.date(2024, 3, 5),), (dt.date(2024, 2, 5),)], "trade_date date")
    chosen = sorted(map(tuple, walk_forward.pairs_in_force(curves, holdings).collect()))
    assert chosen == [(dt.date(2024, 1, 1), 5, 3), (dt.date(2024, 2, 1), 3, 3), (dt.date(2024, 3, 1), 3, 3)]


def test_walking_without_a_rebalance_date_is_an_error(spark, tmp_path):
    for name in ("stock_daily", "valuation", "index_constituents", "index_daily"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="no rebalance date"):
        jobs.walk_forward_backtest(spark, str(tmp_path))
