"""Merged tables: nothing is lost by a stop, and nothing depends on how files are dealt out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorflow.operators import ingest
from factorflow.operators.merge import current_bars, upsert, upsert_bars, upsert_ratios
from factorflow.plans import jobs
from factorflow.settings import Settings
from factorflow.sources import versions
from factorflow.sources.landed import LandedTables
from factorflow.sources.store import StageStore
from factorflow.sources.versions import VersionedTable
from factorflow.streaming.fetch_status import STATE_PARTS, STATUS_COLUMNS, request_counts, run_fetch_status_stream
from factorflow.streaming.upserts import run_upsert_stream
from oracle import data_dir

S = Settings()
rows = lambda df: sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def landed(spark):
    return LandedTables(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def universe(landed):
    return ingest.ingest_universe(landed.index_constituents, S.index_code)


@pytest.mark.parametrize("files_per_batch", [1, 2, 3])
def test_bars_do_not_depend_on_the_batches(spark, landed, universe, files_per_batch):
    store = StageStore.fresh(spark, "bars-by-batch")
    merge = lambda batch: upsert_bars(store, "bars", batch, universe, S.start, S.end)

    def run():
        run_upsert_stream(spark, store.path("landing/*"), landed.stock_daily.schema, merge, store.path("checkpoint"), files_per_batch)

    half = F.xxhash64("extract_id", "date", "close") % 2 == 0  # every extract is split over files
    landed.stock_daily.where(half).repartition(2).write.parquet(store.path("landing/1"))
    run()  # the job stops here, as after an outage
    landed.stock_daily.where(~half | half.isNull()).repartition(2).write.parquet(store.path("landing/2"))
    run()
    run()  # nothing new
    want = jobs.ingest_daily_bars(spark, data_dir("odd"))
    assert rows(current_bars(store, "bars").select(*want.columns)) == rows(want)


def test_an_extract_that_proves_bad_gives_the_earlier_delivery_back(spark):
    row = lambda close, extract, date="2024-01-02": ("000001", date, close, extract, dt.datetime(2024, 2, extract))
    columns = [c for c in ingest.BAR_COLUMNS if c != "close"]
    frame = lambda *r: spark.createDataFrame(r, "code string, date string, close double, extract_id long, fetched_at timestamp_ntz").select("*", *[F.lit(1.0).alias(c) for c in columns])
    universe = spark.createDataFrame([("000001",)], "code string")
    store = StageStore.fresh(spark, "late-bad-extract")
    closes = []
    for batch in (frame(row(5.0, 1)), frame(row(6.0, 2)), frame(row(6.0, 2, "NaT")), frame(row(7.0, 3))):
        upsert_bars(store, "bars", batch, universe, S.start, S.end)
        closes.append([r["close"] for r in current_bars(store, "bars").collect()])
    assert closes == [[5.0], [6.0], [5.0], [7.0]]


def test_ratios_merge_in_any_order(spark, landed, universe):
    want = jobs.ingest_valuation(spark, data_dir("odd"))
    store = StageStore.fresh(spark, "ratios")
    for k in (1, 0, 1):
        upsert_ratios(store, "ratios", landed.valuation.where(F.pmod(F.xxhash64("trade_date", "extract_id"), F.lit(2)) == k), universe, S.start, S.end)
    assert rows(VersionedTable(store, "ratios").read().select(*want.columns)) == rows(want)


def test_a_stop_at_any_step_loses_nothing(spark, monkeypatch):
    store = StageStore.fresh(spark, "stops")
    frame = lambda *r: spark.createDataFrame(r, "code string, month string, sent int")
    upsert(VersionedTable(store, "t"), frame(("a", "2024-01", 1), ("b", "2024-02", 1)), ["code"], ["sent"], "month")
    before, batch = rows(VersionedTable(store, "t").read()), frame(("b", "2024-02", 2), ("c", "2024-03", 1))
    write, rename = StageStore.write, type(store._fs).rename
    for owner, name, real in ((StageStore, "write", write), (type(store._fs), "rename", rename)):
        for stop_at in (1, 2):
            calls = []

            def stops(*args, **options):
                calls.append(1)
                if len(calls) == stop_at:
                    raise KeyboardInterrupt("stopped here")
                return real(*args, **options)

            monkeypatch.setattr(owner, name, stops)
            with pytest.raises(KeyboardInterrupt):
                upsert(VersionedTable(store, "t"), batch, ["code"], ["sent"], "month")
            monkeypatch.setattr(owner, name, real)
            assert rows(VersionedTable(store, "t").read()) == before
    upsert(VersionedTable(store, "t"), batch, ["code"], ["sent"], "month")
    assert rows(VersionedTable(store, "t").read()) == [("a", "2024-01", 1), ("b", "2024-02", 2), ("c", "2024-03", 1)]


def test_status_counts_survive_restarts(spark, landed):
    store = StageStore.fresh(spark, "status")
    parts = [landed.fetch_log.where(F.col("extract_id") % 2 == k) for k in (0, 1)]
    for k, part in enumerate(parts):
        part.repartition(3).write.parquet(store.path(f"landing/{k}"))
        for _ in range(2):
            run_fetch_status_stream(spark, store.path("landing/*"), landed.fetch_log.schema, store, "status", store.path("checkpoint"), 2)
    assert rows(VersionedTable(store, "status").read().select(*STATUS_COLUMNS)) == rows(request_counts(landed.fetch_log).select(*STATUS_COLUMNS))


def test_a_merge_writes_its_batch_and_not_the_table(spark, monkeypatch):
    store = StageStore.fresh(spark, "small-batches")
    frame = lambda *r: spark.createDataFrame(r, "code string, month string, sent int")
    upsert(VersionedTable(store, "t"), frame(*[(f"c{k}", "2024-01", 0) for k in range(5)]), ["code"], ["sent"], "month")
    upsert(VersionedTable(store, "t"), frame(("c0", "2024-01", 1)), ["code"], ["sent"], "month")
    assert sorted(store.read(f"t/data/{folder}").count() for folder in store.children("t/data")) == [1, 5]
    monkeypatch.setattr(versions, "MOST_FOLDERS", 3)
    for sent in (3, 2):  # the first of them brings the folders together, the second comes late
        upsert(VersionedTable(store, "t"), frame(("c1", "2024-01", sent)), ["code"], ["sent"], "month")
    assert rows(VersionedTable(store, "t").read().select("code", "sent")) == [("c0", 1), ("c1", 3), ("c2", 0), ("c3", 0), ("c4", 0)]
    assert VersionedTable(store, "t").deliveries().count() == 6


def test_revised_ratios_do_not_rewrite_their_month(spark):
    store = StageStore.fresh(spark, "revised-ratios")
    universe = spark.createDataFrame([("000001",)], "code string")
    kinds = "ts_code string, trade_date date, pe double, extract_id long, fetched_at timestamp_ntz"
    for extract, days in ((1, (2, 3, 4)), (2, (3,))):
        sent = [("000001", dt.date(2024, 1, day), float(extract), extract, dt.datetime(2024, 2, extract)) for day in days]
        ratios = spark.createDataFrame(sent, kinds).select("*", *[F.lit(1.0).alias(c) for c in ingest.RATIO_COLUMNS if c != "pe"])
        upsert_ratios(store, "ratios", ratios, universe, S.start, S.end)
    assert [r["pe"] for r in VersionedTable(store, "ratios").read().orderBy("trade_date").collect()] == [1.0, 2.0, 1.0]
    assert VersionedTable(store, "ratios").deliveries().count() == 4
    assert sorted(store.read(f"ratios/data/{folder}").count() for folder in store.children("ratios/data")) == [1, 3]


def test_a_batch_is_stored_as_it_landed_and_read_by_its_latest_rows(spark):
    store = StageStore.fresh(spark, "as-landed")
    universe = spark.createDataFrame([("000001",)], "code string")
    sent = [(code, dt.date(2024, 1, 2), float(extract), extract, dt.datetime(2024, 2, extract)) for code in ("1", "000002") for extract in (1, 3, 2)]
    ratios = spark.createDataFrame(sent, "ts_code string, trade_date date, pe double, extract_id long, fetched_at timestamp_ntz")
    upsert_ratios(store, "ratios", ratios.select("*", *[F.lit(1.0).alias(c) for c in ingest.RATIO_COLUMNS if c != "pe"]), universe, S.start, S.end)
    assert sorted(r["pe"] for r in VersionedTable(store, "ratios").deliveries().collect()) == [1.0, 2.0, 3.0]
    assert [r["pe"] for r in VersionedTable(store, "ratios").read().collect()] == [3.0]


def test_kept_counts_have_as_many_parts_in_any_session(spark, landed):
    store = StageStore.fresh(spark, "state-parts")
    landed.fetch_log.limit(50).write.parquet(store.path("landing/1"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run_fetch_status_stream(spark, store.path("landing/*"), landed.fetch_log.schema, store, "status", store.path("checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(name.isdigit() for name in store.children("checkpoint/state/0")) == STATE_PARTS
