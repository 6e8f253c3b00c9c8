"""The whole run resumes after a stop from the first missing stage."""

from factorflow.plans import jobs
from factorflow.plans.run_all import run_all_stages
from factorflow.sources.store import StageStore
from oracle import data_dir


def test_resume_after_a_stop_returns_the_same_summary(spark):
    folder = data_dir("sf0.001")
    store = StageStore.fresh(spark, "resume")
    run_all_stages(spark, folder, store=store, stop_after="clean")
    clean_files = sorted(store.read("clean_panel_000300").inputFiles())
    assert not any(name.startswith("summary") for name in _committed(store))
    resumed = run_all_stages(spark, folder, store=store).collect()
    assert sorted(store.read("clean_panel_000300").inputFiles()) == clean_files
    assert resumed == jobs.performance_summary(spark, folder).collect()
    again = run_all_stages(spark, folder, store=store).collect()
    assert again == resumed


def _committed(store):
    jvm = store.spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store.root)
    fs = path.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)]
