"""Landed files: vendor headers, per-symbol files, mixed layouts and the stage store."""

import pytest
from pyspark.sql import functions as F
from factorflow.sources.landed import tag_symbol_from_path, union_extracts
from factorflow.sources.store import StageStore


def test_per_symbol_files_are_tagged_and_layouts_union(spark):
    store = StageStore.fresh(spark, "per-symbol")
    for code in ("000001", "600519"):
        spark.createDataFrame([(1.0,)], "close double").write.parquet(store.path(f"bars/{code}.parquet"))
    tagged = tag_symbol_from_path(spark.read.parquet(store.path("bars/*.parquet")))
    assert sorted(r.ts_code for r in tagged.collect()) == ["000001", "600519"]
    old = spark.createDataFrame([("000001", 1.0)], "ts_code string, close double")
    new = spark.createDataFrame([("000001", 1.0, 5)], "ts_code string, close double, volume bigint")
    both = union_extracts([old, new, old])
    assert both.count() == 3 and both.where(F.col("volume").isNull()).count() == 2


def test_stage_tables_commit_whole_and_resume(spark):
    store = StageStore.fresh(spark, "store")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert store.stage("t", build).count() == 5
    assert store.stage("t", build).count() == 5
    assert len(calls) == 1
    with pytest.raises(ValueError):
        store.remove_own(store.path("t"))
