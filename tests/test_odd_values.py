"""Values that loads and valuations must carry without loss or failure; all rows are made up for the test."""

import datetime as dt

from factorflow.operators.merge import upsert
from factorflow.operators.performance import period_returns
from factorflow.sources.store import StageStore
from factorflow.sources.versions import VersionedTable


def test_a_target_entered_at_zero_earns_nothing(spark):
    periods = spark.createDataFrame([(1, "s", "d")], "period int, signal_date string, start_date string")
    priced = spark.createDataFrame([(1, "a", 0.5, 0.0, 3.0), (1, "b", 0.5, 2.0, 3.0)], "period int, ts_code string, weight double, price double, exit_price double")
    assert period_returns(periods, priced).first()["period_return"] == 0.25


def test_merging_after_an_empty_first_batch(spark):
    store = StageStore.fresh(spark, "empty-first")
    batch = spark.createDataFrame([("a", 1, 5, "2024-01")], "code string, day int, sent int, month string")
    for part in (batch.limit(0), batch, batch):
        upsert(VersionedTable(store, "bars"), part, ["code", "day"], ["sent"], "month")
    assert VersionedTable(store, "bars").read().count() == 1
