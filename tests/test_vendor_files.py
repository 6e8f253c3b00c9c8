"""Per-symbol vendor files of different layouts, written by the test with invented prices."""

import datetime as dt
import logging

import pytest

from factorflow.plans import jobs
from factorflow.sources.store import StageStore

OLD = "日期,股票代码,开盘,收盘,最高,最低,成交量,成交额,振幅,涨跌幅,涨跌额,换手率,extract_id,fetched_at\n"
NEW = "fetched_at,extract_id,股票代码,收盘,日期,开盘,成交量\n"


@pytest.fixture
def folder(spark, tmp_path):
    """The tests run on one machine, which the session's local master shares."""
    (tmp_path / "000007").mkdir()
    (tmp_path / "000007" / "part-0.csv").write_text(OLD + "2023-06-01,000007,1.5,2.5,3,1,1200.0,,0.1,,0.3,0.4,8,2023-07-01 10:00:00.123456\n")
    (tmp_path / "359.csv").write_text("﻿" + NEW + '2024-02-01 09:00:00.000001,9,000359,7.25,20230602,"7",\n')
    (tmp_path / "000001.csv").write_text("")
    (tmp_path / "000002.csv").write_text("<html>error 502</html>\n")
    (tmp_path / "000003.csv").write_text(NEW)
    (tmp_path / "000004.csv").write_bytes(bytes(range(256)) * 4)
    return str(tmp_path)


def test_unreadable_files_are_reported_and_the_others_load(spark, folder, caplog):
    landed = StageStore.fresh(spark, "vendor-members")
    members = [("000300", code, code, k, dt.date(2023, 1, 1)) for k, code in enumerate(["000007", "000359"])]
    spark.createDataFrame(members, "index_code string, code string, name string, position int, snapshot_date date").write.parquet(landed.path("index_constituents.parquet"))
    with caplog.at_level(logging.WARNING):
        bars = jobs.load_vendor_files(spark, landed.root, folder)
    assert sorted((r["ts_code"], str(r["trade_date"])) for r in bars.collect()) == [("000007", "2023-06-01"), ("000359", "2023-06-02")]
    assert "3 vendor files were left out" in caplog.text and "000002.csv" in caplog.text
