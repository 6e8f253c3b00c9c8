"""Cost, risk and research reports against plain loops over the same tables."""

import datetime as dt
import statistics

import duckdb
import numpy as np
import pandas as pd
import pytest

from factorflow.operators import costs, factor_weights, industry, revisions, survivorship
from factorflow.operators.ingest import BAR_COLUMNS
from factorflow.plans import jobs
from factorflow.plans.pipeline import Pipeline
from factorflow.sources.store import StageStore
from oracle import data_dir

DAY = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, data_dir("odd"), store=StageStore.fresh(spark, "report-tests"), commit_stages=True)


def simulated(panel, holdings, index, cash=1e7, rate=0.0005):
    """Day by day: trade when targets take effect, then value what is held."""
    bars = {(r.ts_code, r.trade_date): (r.open, r.close) for r in panel.itertuples()}
    history = {s: sorted(d for c, d in bars if c == s) for s in {c for c, _ in bars}}
    targets = {d: dict(zip(g.ts_code, g.weight)) for d, g in holdings.groupby("trade_date")}
    good = lambda x: x is not None and x == x and x > 0

    def close(s, day, before=False):
        for d in reversed(history.get(s, [])):
            if (d < day if before else d <= day) and good(bars[s, d][1]):
                return bars[s, d][1]
        return None

    def trade_price(s, day):
        opened = bars.get((s, day), (None, None))[0]
        return opened if good(opened) else close(s, day, before=True)

    days = sorted(d for d in index if d >= min(targets))
    shares, left, out, previous = {}, cash, [], None
    for day in days:
        cost = 0.0
        due = [d for d in targets if previous is not None and previous <= d < day]
        if due:
            price = {s: trade_price(s, day) for s in {*shares, *targets[max(due)]}}
            value = left + sum(n * price[s] for s, n in shares.items())
            wanted = {s: w for s, w in targets[max(due)].items() if price[s]}
            cost = rate * sum(abs(value * wanted.get(s, 0) - shares.get(s, 0) * (price[s] or 0)) for s in price)
            shares = {s: w * (value - cost) / price[s] for s, w in wanted.items()}
            left = (value - cost) * (1 - sum(wanted.values()))
        nav = left + sum(n * (close(s, day) or trade_price(s, day)) for s, n in shares.items())
        out.append((day, nav, cost, index[day]))
        previous = day
    return out


def test_value_after_costs_equals_a_day_by_day_loop(pipe):
    daily = costs.value_after_costs(pipe.clean, pipe.holdings, pipe.index_bars).toPandas().sort_values("trade_date")
    index = dict(pipe.index_bars.select("trade_date", "close").collect())
    want = simulated(pipe.clean.toPandas(), pipe.holdings.toPandas(), index)
    assert list(daily.trade_date) == [r[0] for r in want]
    for column, k in (("nav", 1), ("cost", 2), ("benchmark_close", 3)):
        np.testing.assert_allclose(daily[column], [r[k] for r in want], rtol=1e-9, atol=1e-6)
    np.testing.assert_allclose(daily.excess, [100 * r[1] / want[0][1] - 100 * r[3] / want[0][3] for r in want], atol=1e-9)


def test_odd_prices_and_targets(spark):
    # invented prices: a never opens on day 2, b has no price before day 4, c opens at zero
    bars = [("a", DAY(1), 9.0, 10.0), ("a", DAY(3), 11.0, 12.0), ("a", DAY(6), None, 13.0), ("b", DAY(4), 5.0, 5.5), ("b", DAY(6), 6.0, 6.5),
            ("c", DAY(0), 1.0, 2.0), ("c", DAY(2), 0.0, 2.2), ("c", DAY(5), 2.4, 0.0)]
    held = [("a", DAY(0), 0.5), ("b", DAY(0), 0.3), ("b", DAY(1), 0.4), ("c", DAY(1), 0.5), ("a", DAY(4), 0.25), ("b", DAY(4), 0.75), ("a", DAY(6), 1.0)]
    index = {DAY(k): 100.0 + k for k in (0, 2, 3, 5, 6)}
    panel = spark.createDataFrame(bars, "ts_code string, trade_date date, open double, close double")
    holdings = spark.createDataFrame(held, "ts_code string, trade_date date, weight double")
    days = spark.createDataFrame(list(index.items()), "trade_date date, close double")
    got = costs.value_after_costs(panel, holdings, days).select("trade_date", "nav", "cost", "benchmark_close").orderBy("trade_date").collect()
    want = simulated(panel.toPandas(), holdings.toPandas(), index)
    assert [tuple(r) for r in got] == [(r[0], pytest.approx(r[1]), pytest.approx(r[2]), r[3]) for r in want]


def test_risk_inherits_earlier_peaks(spark):
    navs = [(dt.date(2024, 1, 30), 100.0, 10.0), (dt.date(2024, 1, 31), 110.0, 11.0), (dt.date(2024, 2, 1), 99.0, 11.0), (dt.date(2024, 2, 2), 104.5, 12.1)]
    rows = {r["period"]: r for r in costs.risk_report(spark.createDataFrame(navs, "trade_date date, nav double, benchmark_close double")).collect()}
    assert set(rows) == {"2024-01", "2024-02", "all"}
    january, february, whole = rows["2024-01"], rows["2024-02"], rows["all"]
    assert (january["days"], january["total_return"], january["volatility"], january["max_drawdown"]) == (1, pytest.approx(10), None, 0)
    assert february["max_drawdown"] == whole["max_drawdown"] == pytest.approx(-10)
    r, b = [99 / 110 - 1, 104.5 / 99 - 1], [0, 0.1]
    assert february["total_return"] == pytest.approx(-5) and february["benchmark_return"] == pytest.approx(10)
    assert february["volatility"] == pytest.approx(100 * statistics.stdev(r))
    assert february["tracking_error"] == pytest.approx(100 * statistics.stdev(x - y for x, y in zip(r, b)))
    assert whole["days"] == 3 and whole["total_return"] == pytest.approx(4.5)


def test_later_members_never_change_what_was_picked_then(spark):
    dates = spark.createDataFrame([(DAY(k),) for k in (0, 3, 6)], "trade_date date")
    value = {"000001": 3.0, "000002": 2.0, "000003": 1.0}
    factors = spark.createDataFrame([(c, DAY(k), v, v, v) for c, v in value.items() for k in (0, 3, 6)], "ts_code string, trade_date date, value double, momentum double, low_vol double")
    grow = {"000001": 2.0, "000002": 1.0, "000003": 0.5}
    panel = spark.createDataFrame([(c, DAY(k), 10.0 * g ** (k // 3)) for c, g in grow.items() for k in (0, 3, 6)], "ts_code string, trade_date date, close double")
    lists = [("000300", "2", DAY(-9)), ("000300", "000003", DAY(-9)), ("000300", "1", DAY(2)), ("000300", "3", DAY(2)), ("000905", "000001", DAY(-9))]

    def report(rows):
        members = spark.createDataFrame(rows, "index_code string, code string, snapshot_date date")
        return {r["trade_date"]: tuple(r)[1:] for r in survivorship.survivorship_bias(panel, factors, dates, members, top_n=1).collect()}

    assert report(lists) == {DAY(0): (pytest.approx(100), pytest.approx(0), 0), DAY(3): (pytest.approx(100), pytest.approx(100), 1)}
    later = report([*lists, ("000300", "3", DAY(5))])
    assert later == {DAY(0): (pytest.approx(-50), pytest.approx(0), 0), DAY(3): (pytest.approx(-50), pytest.approx(100), 0)}
    assert report([("000300", "1", DAY(1))])[DAY(0)] == (pytest.approx(100), None, 0)


def test_scores_within_industries_equal_plain_groups(pipe):
    got = industry.sector_neutral_scores(pipe.factors, pipe.clean, pipe.rebalance_dates, pipe.landed.stock_industry).toPandas()
    classes = {}
    for r in pipe.landed.stock_industry.collect():
        code = r["code"].strip()
        classes.setdefault(code.zfill(6) if code.isdigit() else code, {}).setdefault(r["valid_from"], set()).add(r["industry_code"] or "")

    def of(row):
        past = [d for d in classes.get(row.ts_code, {}) if d <= row.trade_date]
        return (max(classes[row.ts_code][max(past)]) or None) if past else None

    dates = {r[0] for r in pipe.rebalance_dates.collect()}
    factors, panel = (t.toPandas() for t in (pipe.factors, pipe.clean))
    tables = []
    for table in (factors, panel):
        table = table[table.trade_date.isin(dates)].copy()
        table["group"] = [of(r) for r in table.itertuples()]
        tables.append({k: g for k, g in table.groupby(["trade_date", "group"])})
    assert len(got) == factors.trade_date.isin(dates).sum() and got.industry_code.isna().any()
    values = factors.set_index(["ts_code", "trade_date"])
    for r in got.itertuples():
        expected = of(r)
        assert (r.industry_code or None) == expected
        if expected is None:
            assert r.composite_score == 0 and pd.isna(r.z_value) and pd.isna(r.median_pb)
            continue
        peers, market = (t[r.trade_date, expected] for t in tables)
        total = 0
        for c in ("value", "momentum", "low_vol"):
            x = peers[c].to_numpy()
            z = None if len(x) < 2 else 0 if x.min() == x.max() else (values.loc[(r.ts_code, r.trade_date), c] - x.mean()) / x.std(ddof=1)
            assert pd.isna(getattr(r, f"z_{c}")) if z is None else getattr(r, f"z_{c}") == pytest.approx(z, abs=1e-7)
            total += z or 0
        assert r.composite_score == pytest.approx(total, abs=1e-7)
        assert (r.median_pe_ttm, r.median_pb) == (pytest.approx(market.pe_ttm.median()), pytest.approx(market.pb.median()))


def test_learned_weights_equal_a_direct_fit(pipe):
    got = {r["trade_date"]: r for r in factor_weights.learn_factor_weights(pipe.scores, pipe.clean).collect()}
    scores = pipe.scores.toPandas().fillna({"z_value": 0, "z_momentum": 0, "z_low_vol": 0})
    closes = {c: dict(zip(g.trade_date, g.close)) for c, g in pipe.clean.toPandas().groupby("ts_code")}
    dates, z, y = sorted(got), [], []
    for k, day in enumerate(dates):
        today = scores[scores.trade_date == day]
        if z:
            x, target = np.array(z), np.array(y)
            centred = x - x.mean(axis=0)
            w = np.linalg.solve(centred.T @ centred + np.eye(3), centred.T @ (target - target.mean()))
        else:
            w = np.ones(3)
        assert got[day]["pairs"] == len(z)
        np.testing.assert_allclose([got[day][f"w_{c}"] for c in ("value", "momentum", "low_vol")], w, rtol=1e-6, atol=1e-9)
        if k + 1 < len(dates):
            for r in today.itertuples():
                own = closes[r.ts_code]
                z.append((r.z_value, r.z_momentum, r.z_low_vol))
                y.append(own[max(d for d in own if d <= dates[k + 1])] / own[day] - 1)
        best = sorted(today.itertuples(), key=lambda r: (-np.dot(w, (r.z_value, r.z_momentum, r.z_low_vol)), r.ts_code))[:5]
        assert got[day]["picks"] == sorted(r.ts_code for r in best)


def test_learning_from_nothing_is_an_error(pipe):
    with pytest.raises(ValueError, match="no rebalance date"):
        factor_weights.learn_factor_weights(pipe.scores.limit(0), pipe.clean)


def test_revisions_are_changes_between_deliveries(spark):
    bar = lambda close, volume, extract, hour, date="2024-01-02", code="7": (date, code, 1.0, close, 1.0, 1.0, volume, 1.0, 1.0, 1.0, 1.0, 1.0, extract, dt.datetime(2024, 2, 1, hour))
    rows = [bar(5.0, 10, 1, 1), bar(5.0, 10, 1, 1), bar(5.0, None, 2, 2, "20240102", "000007"), bar(5.0, None, 3, 3), bar(6.0, 12, 4, 4), bar(9.0, 9, 5, 5), bar(6.0, 12, 6, 6),
            bar(6.0, 12, 6, 6, "NaT"), bar(1.0, 1, 1, 1, "2024-01-03")]
    names = ["date", "code", *BAR_COLUMNS, "extract_id", "fetched_at"]
    types = ["string", "string", *["bigint" if c == "volume" else "double" for c in BAR_COLUMNS], "bigint", "timestamp_ntz"]
    landed = spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))
    log = spark.createDataFrame([(5, "live_bars"), (1, "daily_bars")], "extract_id long, feed string")
    found = sorted(tuple(r) for r in revisions.bar_revisions(landed, log).collect())
    assert found == [("000007", DAY(1), 2, 1, 1, 5.0, 5.0, 10, None), ("000007", DAY(1), 4, 3, 2, 5.0, 6.0, None, 12)]


def test_revisions_of_the_landed_tables_equal_sql(spark):
    folder = data_dir("odd")
    found = jobs.bar_revisions(spark, folder)
    con = duckdb.connect()
    differs = " + ".join(f"(d.{c} IS DISTINCT FROM lag(d.{c}) OVER w)::INT" for c in BAR_COLUMNS)
    order = "volume DESC NULLS LAST, amount DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, turnover DESC NULLS LAST"
    want = con.execute(f"""
        WITH r AS (SELECT lpad(trim(code), 6, '0') AS c, coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%Y%m%d')) AS day, *
                   FROM '{folder}/stock_daily.parquet' WHERE extract_id NOT IN (SELECT extract_id FROM '{folder}/fetch_log.parquet' WHERE feed = 'live_bars')),
        d AS (SELECT * FROM r WHERE day IS NOT NULL QUALIFY row_number() OVER (PARTITION BY c, day, extract_id ORDER BY fetched_at DESC, {order}) = 1),
        x AS (SELECT {differs} AS changed, lag(extract_id) OVER w AS before FROM d WINDOW w AS (PARTITION BY c, day ORDER BY fetched_at, extract_id))
        SELECT count(*), sum(changed) FROM x WHERE before IS NOT NULL AND changed > 0""").fetchone()
    assert (found.count(), found.groupBy().sum("changed").first()[0]) == want
