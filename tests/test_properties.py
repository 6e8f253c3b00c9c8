"""Properties of the operators: order and partition independence, locality, invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorflow.operators import factor_table, factors, performance
from factorflow.plans.pipeline import Pipeline
from factorflow.sources.store import StageStore
from factorflow.sources.versions import VersionedTable
from oracle import data_dir


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, data_dir("odd"), store=StageStore.fresh(spark, "property-tests"), commit_stages=True)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_ignore_input_order_and_partitioning(spark, pipe):
    shuffled = pipe.clean.repartition(7).orderBy(F.rand(3))
    assert rows(factors.factor_panel(shuffled)) == rows(factors.factor_panel(pipe.clean.coalesce(1)))


def test_later_rows_never_change_earlier_factors(spark, pipe):
    cut = dt.date(2024, 1, 15)
    early = factors.factor_panel(pipe.clean.where(F.col("trade_date") <= cut))
    full = factors.factor_panel(pipe.clean).where(F.col("trade_date") <= cut)
    assert rows(early) == rows(full)


def test_one_symbol_never_changes_another(spark, pipe):
    codes = [r.ts_code for r in pipe.clean.select("ts_code").distinct().orderBy("ts_code").limit(3).collect()]
    alone = factors.factor_panel(pipe.clean.where(F.col("ts_code") == codes[0]))
    together = factors.factor_panel(pipe.clean).where(F.col("ts_code") == codes[0])
    assert rows(alone) == rows(together)


@pytest.mark.parametrize("bucket", [9, 10, 64])
def test_panel_volatility_ignores_bucket_size(spark, pipe, bucket):
    small = factors.factor_panel(pipe.clean, vol_scope="panel", bucket_rows=bucket)
    assert rows(small) == rows(factors.factor_panel(pipe.clean, vol_scope="panel"))


def test_table_grown_month_by_month_equals_full_run(spark, pipe):
    store, panel = StageStore.fresh(spark, "growing"), pipe.clean
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    day = F.col("trade_date")
    before, in_march, in_april = day < march, (day >= march) & (day < april), day >= april
    for months in (before, in_march, in_april, in_april):  # the last month twice
        factor_table.append_factors(store, "factors", panel.where(months))
    factor_table.append_factors(store, "factors", panel.limit(0))
    grown = VersionedTable(store, "factors").read().select(*factors.FACTOR_COLUMNS)
    assert rows(grown) == rows(factors.factor_panel(panel))


def test_zscores_have_mean_zero_and_weights_sum_to_at_most_one(spark, pipe):
    means = pipe.scores.groupBy("trade_date").agg(F.avg("z_value").alias("m"), F.count("z_value").alias("n"))
    assert all(abs(r.m) < 1e-9 for r in means.where("n >= 2").collect())
    sums = pipe.holdings.groupBy("trade_date").agg(F.sum("weight").alias("w")).collect()
    assert sums and all(r.w <= 1.0 + 1e-12 for r in sums)


def test_flat_prices_give_flat_value(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    bars = spark.createDataFrame(
        [(c, d, 5.0, 5.0) for c in ("A", "B", "C") for d in days], "ts_code string, trade_date date, open double, close double"
    )
    index = spark.createDataFrame([(d, 100.0) for d in days], "trade_date date, close double")
    holdings = spark.createDataFrame(
        [("A", days[0], 0.2), ("B", days[0], 0.2), ("C", days[3], 0.2)], "ts_code string, trade_date date, weight double"
    )
    held = performance.held_bars(bars, holdings)
    cal = performance.valuation_calendar(held, index)
    periods = performance.holding_periods(holdings, cal)
    priced = performance.priced_targets(holdings, periods, held)
    returns = performance.period_returns(periods, priced)
    daily = performance.evaluate_portfolio(cal, periods, returns, priced, held, index)
    assert {r.nav for r in daily.collect()} == {1e7}


def test_keyed_selection_equals_each_group_alone(spark):
    folder = data_dir("odd")
    store = StageStore.fresh(spark, "keyed-selection")
    keyed = Pipeline(spark, folder, store=store, keys=("index_code",)).holdings
    for code in ("000300", "000852"):
        alone = Pipeline(spark, folder, Pipeline(spark, folder).settings.with_(index_code=code), store).holdings
        assert rows(keyed.where(F.col("index_code") == code).drop("index_code")) == rows(alone)


def test_keyed_valuation_equals_each_index_alone(spark):
    folder = data_dir("odd")
    store = StageStore.fresh(spark, "keyed-valuation")
    keyed = Pipeline(spark, folder, store=store, keys=("index_code",), commit_stages=True).summary
    codes = [r.index_code for r in keyed.select("index_code").collect()]
    assert codes
    for code in codes:
        settings = Pipeline(spark, folder).settings.with_(index_code=code)
        alone = Pipeline(spark, folder, settings, StageStore.fresh(spark, f"alone-{code}"), commit_stages=True).summary
        got = keyed.where(F.col("index_code") == code).drop("index_code").collect()
        want = alone.collect()
        assert len(got) == len(want) == 1
        assert tuple(got[0]) == pytest.approx(tuple(want[0]), rel=1e-12)
