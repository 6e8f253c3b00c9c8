"""Hand-computed cases for the cleaning, factor, selection and valuation rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from factorflow.functions import normalize_code, parse_trade_date
from factorflow.operators import cleaning, factors, performance, portfolio
from factorflow.operators.ingest import BAR_COLUMNS, RATIO_COLUMNS

D = dt.date


def bars_df(spark, rows):
    """Made-up bars for the tests. rows: (ts_code, trade_date, close, volume, turnover)."""
    data = [
        (c, d, close, close, close, close, vol, 1.0, 1.0, 1.0, 1.0, turn)
        for c, d, close, vol, turn in rows
    ]
    schema = "ts_code string, trade_date date, " + ", ".join(
        f"{c} {'bigint' if c == 'volume' else 'double'}" for c in BAR_COLUMNS
    )
    return spark.createDataFrame(data, schema)


def ratios_df(spark, rows):
    """Made-up ratios for the tests. rows: (ts_code, trade_date, pe_ttm, pb)."""
    data = [(c, d, 1.0, pe, pb, 1.0, 1.0, 1.0) for c, d, pe, pb in rows]
    schema = "ts_code string, trade_date date, " + ", ".join(f"{c} double" for c in RATIO_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_median_fill_counts_outliers_and_runs_before_bounds(spark):
    day = D(2024, 1, 2)
    codes = ["000001", "000002", "000003", "000004", "000005"]
    pes = [-5.0, 10.0, 20.0, 500.0, None]
    bars = bars_df(spark, [(c, day, 10.0, 100, 1.0) for c in codes])
    vals = ratios_df(spark, [(c, day, pe, 1.0) for c, pe in zip(codes, pes)])
    out = {r.ts_code: r.pe_ttm for r in cleaning.clean_panel(bars, vals).collect()}
    assert out == {"000002": 10.0, "000003": 20.0, "000005": 15.0}


def test_day_without_any_ratio_disappears(spark):
    day = D(2024, 1, 2)
    bars = bars_df(spark, [("000001", day, 10.0, 100, 1.0), ("000002", day, 10.0, 100, 1.0)])
    vals = ratios_df(spark, [("000001", day, 10.0, None), ("000002", day, 12.0, None)])
    assert cleaning.clean_panel(bars, vals).count() == 0


def test_bounds_are_strict(spark):
    day = D(2024, 1, 2)
    rows = [("000001", 0.0, 1.0), ("000002", 100.0, 1.0), ("000003", 10.0, 0.0), ("000004", 10.0, 20.0)]
    bars = bars_df(spark, [(c, day, 10.0, 100, 1.0) for c, _, _ in rows])
    vals = ratios_df(spark, [(c, day, pe, pb) for c, pe, pb in rows])
    assert cleaning.clean_panel(bars, vals).count() == 0


def test_incomplete_bars_dropped_but_zero_volume_kept(spark):
    day = D(2024, 1, 2)
    bars = bars_df(spark, [("000001", day, None, 100, 1.0), ("000002", day, 10.0, None, 1.0), ("000003", day, 10.0, 0, 1.0)])
    vals = ratios_df(spark, [(c, day, 10.0, 1.0) for c in ("000001", "000002", "000003")])
    assert [r.ts_code for r in cleaning.clean_panel(bars, vals).collect()] == ["000003"]


def test_market_cap_and_zero_turnover(spark):
    day = D(2024, 1, 2)
    bars = bars_df(spark, [("000001", day, 10.0, 1000, 2.0), ("000002", day, 10.0, 1000, 0.0)])
    vals = ratios_df(spark, [("000001", day, 10.0, 1.0), ("000002", day, 10.0, 1.0)])
    out = {r.ts_code: r.market_cap for r in cleaning.clean_panel(bars, vals).collect()}
    assert out == {"000001": 500_000.0, "000002": None}


def panel(spark, series):
    """A made-up panel. series: {code: [closes]} on consecutive days from 2024-01-01; pe_ttm 10."""
    rows = [
        (code, D(2024, 1, 1) + dt.timedelta(days=i), float(c), 10.0)
        for code, closes in series.items()
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, "ts_code string, trade_date date, close double, pe_ttm double")


def test_warm_up_leaves_one_row_on_the_eleventh_close(spark):
    out = factors.factor_panel(panel(spark, {"000001": [2.0**i for i in range(11)]})).collect()
    assert len(out) == 1
    assert out[0].momentum == pytest.approx(math.log(1024), abs=1e-6)
    assert out[0].low_vol == 0.0
    assert out[0].value == pytest.approx(0.1)


def test_volatility_scope_symbol_and_panel(spark):
    p = panel(spark, {"000001": [5.0] * 11, "000002": [2.0**i for i in range(11)]})
    per_symbol = factors.factor_panel(p).collect()
    assert sorted(r.low_vol for r in per_symbol) == [0.0, 0.0]
    as_coded = factors.factor_panel(p, vol_scope="panel").collect()
    assert [round(r.low_vol, 6) for r in as_coded] == [-0.527046, -0.527046]


def test_zero_close_gives_null_return_and_momentum(spark):
    out = factors.daily_returns(panel(spark, {"000001": [1.0, 0.0, 2.0]})).orderBy("trade_date").collect()
    assert [r.ret for r in out] == [None, -1.0, None]


def test_rebalance_grid_skips_days_without_factors(spark):
    weekdays = [D(2025, 6, 16) + dt.timedelta(days=i) for i in range(15)]
    weekdays = [d for d in weekdays if d.weekday() < 5]
    f = spark.createDataFrame([("000001", d, 1.0, 1.0, 1.0) for d in weekdays], "ts_code string, trade_date date, value double, momentum double, low_vol double")
    got = sorted(r.trade_date for r in portfolio.rebalance_dates(f, 3).collect())
    assert got == [D(2025, 6, 16), D(2025, 6, 19), D(2025, 6, 25)]


def factor_rows(spark, per_date):
    rows = [
        (code, d, v, v, v) for d, items in per_date.items() for code, v in items
    ]
    return spark.createDataFrame(rows, "ts_code string, trade_date date, value double, momentum double, low_vol double")


def test_zscores_constant_and_lone_dates(spark):
    d1, d2, d3 = D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)
    f = factor_rows(spark, {
        d1: [("000001", 1.0), ("000002", 2.0), ("000003", 3.0)],
        d2: [("000001", 0.1), ("000002", 0.1), ("000003", 0.1)],
        d3: [("000001", 7.0)],
    })
    dates = spark.createDataFrame([(d1,), (d2,), (d3,)], "trade_date date")
    s = {(r.trade_date, r.ts_code): r for r in portfolio.rebalance_scores(f, dates).collect()}
    assert [s[(d1, c)].z_value for c in ("000001", "000002", "000003")] == [-1.0, 0.0, 1.0]
    assert all(s[(d2, c)].z_value == 0.0 for c in ("000001", "000002", "000003"))
    lone = s[(d3, "000001")]
    assert lone.z_value is None and lone.composite_score == 0.0 and lone.rank == 1
    picks = portfolio.build_portfolio(portfolio.rebalance_scores(f, dates)).where(F.col("trade_date") == d3).collect()
    assert [(r.ts_code, r.weight) for r in picks] == [("000001", 0.2)]


def test_ties_go_to_lower_codes(spark):
    d = D(2024, 1, 1)
    f = factor_rows(spark, {d: [(f"00000{i}", 1.0) for i in (6, 3, 1, 5, 2, 4)]})
    dates = spark.createDataFrame([(d,)], "trade_date date")
    picks = portfolio.build_portfolio(portfolio.rebalance_scores(f, dates)).collect()
    assert sorted(r.ts_code for r in picks) == ["000001", "000002", "000003", "000004", "000005"]


def test_codes_and_dates_normalise(spark):
    # made-up codes and date texts for the test
    df = spark.createDataFrame(
        [(" 1", "20240229"), ("000001", "2024-02-30"), ("7359", "24-1-5"), ("1234567", "NaT")], "c string, d string"
    )
    out = df.select(normalize_code("c").alias("c"), parse_trade_date("d").alias("d")).collect()
    assert [r.c for r in out] == ["000001", "000001", "007359", "1234567"]
    assert [r.d for r in out] == [D(2024, 2, 29), None, None, None]


def test_last_submission_wins(spark):
    t = spark.createDataFrame(
        [("000001", D(2024, 1, 1), 0.2, 1), ("000001", D(2024, 1, 1), 0.3, 2)],
        "ts_code string, trade_date date, weight double, seq int",
    )
    assert [r.weight for r in portfolio.latest_target_weights(t).collect()] == [0.3]


def worked_valuation(spark):
    """Made-up prices: two symbols over five days, with a signal on the last day that never takes effect."""
    days = [D(2025, 6, 2) + dt.timedelta(days=i) for i in range(5)]
    a = [(10, 10), (10, 11), (11, 12), (12, 12), (12, 15)]
    b = [(20, 20), (20, 18), (18, 20), (25, 30)]
    bars = spark.createDataFrame(
        [("A", d, float(o), float(c)) for d, (o, c) in zip(days, a)]
        + [("B", d, float(o), float(c)) for d, (o, c) in zip(days, b)],
        "ts_code string, trade_date date, open double, close double",
    )
    index = spark.createDataFrame(
        [(d, c) for d, c in zip(days, [4000.0, 4040.0, 4080.0, 4120.0, 4200.0])], "trade_date date, close double"
    )
    holdings = spark.createDataFrame(
        [("A", days[0], 0.5), ("B", days[0], 0.5), ("B", days[2], 0.5), ("A", days[4], 1.0)],
        "ts_code string, trade_date date, weight double",
    )
    held = performance.held_bars(bars, holdings)
    cal = performance.valuation_calendar(held, index)
    periods = performance.holding_periods(holdings, cal)
    priced = performance.priced_targets(holdings, periods, held)
    returns = performance.period_returns(periods, priced, 1000.0)
    daily = performance.evaluate_portfolio(cal, periods, returns, priced, held, index, 1000.0)
    return days, daily, returns, priced


def test_worked_valuation_nav_and_summary(spark):
    days, daily, returns, _ = worked_valuation(spark)
    nav = [r.nav for r in daily.orderBy("trade_date").collect()]
    assert nav == pytest.approx([1000.0, 1000.0, 1100.0, 1347.5, 1347.5])
    summary = performance.performance_summary(daily).collect()[0]
    assert summary.total_return == pytest.approx(34.75)
    assert summary.benchmark_return == pytest.approx(5.0)
    assert summary.excess_return == pytest.approx(29.75)
    r = returns.orderBy("period").collect()
    assert [x.period_return for x in r] == pytest.approx([0.225, 0.1])
    assert [x.start_capital for x in r] == pytest.approx([1000.0, 1225.0])


def test_worked_valuation_trades(spark):
    days, _, returns, priced = worked_valuation(spark)
    trades = {(r.trade_date, r.ts_code): r.trade_value for r in performance.rebalance_trades(returns, priced).collect()}
    assert trades == pytest.approx({
        (days[1], "A"): 500.0, (days[1], "B"): 500.0, (days[3], "A"): -600.0, (days[3], "B"): -12.5,
    })
