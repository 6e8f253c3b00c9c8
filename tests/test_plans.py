"""Physical plans of each stage over committed inputs: pushdown, pruning, no
Python in the hot path, no single-partition work over panel-sized tables."""

import pytest

from factorflow.operators import cleaning, factors, ingest, performance, portfolio
from factorflow.plans.pipeline import Pipeline
from factorflow.sources.store import StageStore
from oracle import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, data_dir("sf0.001"), store=StageStore.fresh(spark, "plan-tests"), commit_stages=True)


@pytest.fixture(scope="module")
def stages(pipe):
    s = pipe.settings
    t = pipe.landed
    return {
        "bars": ingest.ingest_daily_bars(t.stock_daily, pipe.members, s.start, s.end),
        "valuation": ingest.ingest_valuation(t.valuation, pipe.members, s.start, s.end),
        "clean": cleaning.clean_panel(pipe.bars, pipe.valuation),
        "factors": factors.factor_panel(pipe.clean),
        "factors_panel_scope": factors.factor_panel(pipe.clean, vol_scope="panel"),
        "scores": portfolio.rebalance_scores(pipe.factors, pipe.rebalance_dates),
        "daily": performance.evaluate_portfolio(
            pipe.calendar, pipe.periods, pipe.period_returns, pipe.priced_targets,
            pipe.held_bars, pipe.index_bars,
        ),
    }


def test_ingest_pushes_the_window_into_the_scan(stages):
    scan = [l for l in plan(stages["valuation"]).splitlines() if "FileScan parquet" in l][0]
    assert "PushedFilters" in scan and "trade_date" in scan.split("PushedFilters")[1]


def test_resume_plan_never_reads_the_error_text(pipe):
    scan = [l for l in plan(ingest.resume_plan(pipe.landed.fetch_log)).splitlines() if "FileScan parquet" in l][0]
    read = scan.split("ReadSchema:")[1]
    assert "message" not in read and "feed" in read


@pytest.mark.parametrize("stage", ["bars", "valuation", "clean", "factors", "scores", "daily"])
def test_no_python_udfs(stages, stage):
    text = plan(stages[stage])
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def gathered_rows(text: str) -> list[str]:
    """Single-partition exchanges that carry rows, not one partial aggregate per task."""
    lines = text.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in below and "partial_" in below):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("stage", ["bars", "valuation", "clean", "factors", "scores"])
def test_panel_stages_never_gather_rows_to_one_partition(stages, stage):
    assert gathered_rows(plan(stages[stage])) == []


def test_panel_volatility_gathers_only_the_per_date_offsets(stages):
    gathered = [l for l in plan(stages["factors_panel_scope"]).splitlines() if "SinglePartition" in l]
    assert len(gathered) <= 1


def test_latest_delivery_is_limited_before_the_shuffle(stages):
    assert "WindowGroupLimit" in plan(stages["bars"])


def test_the_best_of_a_date_are_taken_before_the_shuffle(pipe):
    best = plan(portfolio.build_portfolio(portfolio.rebalance_scores(pipe.factors, pipe.rebalance_dates)))
    assert best.count("WindowGroupLimit") == 2  # once in each task, once after the shuffle
