"""Entry point: every stage from landed files to the performance summary.

Each stage reads only the committed tables of the stages before it. A stage
table appears whole or not at all (see `StageStore`), so after a stop at any
point a rerun with the same store skips the complete stages and resumes at the
first missing one, returning the same summary.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from factorflow import __version__
from factorflow.plans.pipeline import Pipeline
from factorflow.sources.landed import LandedTables
from factorflow.settings import Settings
from factorflow.sources.store import StageStore, storage_root

# Stages in run order, by the pipeline attribute that builds each.
STAGES = (
    "universe",
    "bars",
    "valuation",
    "index_bars",
    "status",
    "clean",
    "factors",
    "rebalance_dates",
    "scores",
    "holdings",
    "held_bars",
    "calendar",
    "periods",
    "priced_targets",
    "period_returns",
    "daily",
    "summary",
)


def run_store(spark: SparkSession, folder: str, settings: Settings = Settings()) -> StageStore:
    """The store of a run over `folder` with `settings`: the same folder on every rerun.

    The folder is named by the library version, the settings and the size and
    modification time of every landed file, so new landings or a new release
    start a new run instead of resuming a stale one.
    """
    files = LandedTables(spark, folder).fingerprint()
    key = f"{__version__}|{folder.rstrip('/')}|{settings}|{files}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:16]
    return StageStore(spark, f"{storage_root(spark)}/factorflow/run_all_stages-{tag}")


def run_all_stages(
    spark: SparkSession,
    folder: str,
    settings: Settings = Settings(),
    store: StageStore | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) every stage and return the performance summary row.

    `stop_after` ends the run after that stage is committed, as an operator
    would interrupt it.
    """
    p = Pipeline(spark, folder, settings, store or run_store(spark, folder, settings), commit_stages=True)
    for stage in STAGES:
        getattr(p, stage)
        if stage == stop_after:
            return p.store.read(stage) if p.store.complete(stage) else getattr(p, stage)
    return p.summary.select(
        "initial_value", "final_value", "total_return", "benchmark_return", "excess_return"
    )
