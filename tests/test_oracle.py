"""Each report equals the DuckDB statement that states it, on small and odd tables."""

import pytest

from factorflow.plans import jobs
from factorflow.plans.duckdb_sql import ORACLE_SQL
from factorflow.plans.run_all import run_all_stages
from oracle import compare, data_dir

JOBS = {
    "ingest_universe": jobs.ingest_universe,
    "limit_universe": jobs.limit_universe,
    "ingest_daily_bars": jobs.ingest_daily_bars,
    "ingest_valuation": jobs.ingest_valuation,
    "ingest_index_bars": jobs.ingest_index_bars,
    "ingest_status": jobs.ingest_status,
    "validate_daily_bars": jobs.validate_daily_bars,
    "validate_valuation": jobs.validate_valuation,
    "fetch_log_reconcile": jobs.fetch_log_reconcile,
    "resume_plan": jobs.resume_plan,
    "clean_panel": jobs.clean_panel,
    "sort_panel": jobs.sort_panel,
    "export_clean_panel_csv": jobs.export_clean_panel_csv,
    "daily_returns": jobs.daily_returns,
    "factor_panel": jobs.factor_panel,
    "factor_panel_as_coded": jobs.factor_panel_as_coded,
    "factor_panel_incremental": jobs.factor_panel_incremental,
    "date_bounds": jobs.date_bounds,
    "rebalance_dates": jobs.rebalance_dates,
    "rebalance_scores": jobs.rebalance_scores,
    "build_portfolio": jobs.build_portfolio,
    "held_symbols": jobs.held_symbols,
    "exited_positions": jobs.exited_positions,
    "holding_turnover": jobs.holding_turnover,
    "multi_index_selection": jobs.multi_index_selection,
    "vol_scope_overlap": jobs.vol_scope_overlap,
    "stage_counts": jobs.stage_counts,
    "valuation_calendar": jobs.valuation_calendar,
    "holding_periods": jobs.holding_periods,
    "asof_prices": jobs.asof_prices,
    "period_returns": jobs.period_returns,
    "rebalance_trades": jobs.rebalance_trades,
    "evaluate_portfolio": jobs.evaluate_portfolio,
    "performance_summary": jobs.performance_summary,
    "portfolio_param_sweep": jobs.portfolio_param_sweep,
    "run_all_stages": run_all_stages,
    "factor_ic": jobs.factor_ic,
    "membership_changes": jobs.membership_changes,
    "factor_decay": jobs.factor_decay,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_tables(spark, name):
    folder = data_dir("odd")
    assert compare(JOBS[name](spark, folder), folder, ORACLE_SQL[name]) is None


@pytest.mark.parametrize("name", ["build_portfolio", "evaluate_portfolio", "multi_index_selection"])
def test_matches_sql_on_smallest_tables(spark, name):
    folder = data_dir("sf0.001")
    assert compare(JOBS[name](spark, folder), folder, ORACLE_SQL[name]) is None


def test_approximate_median_fill_stays_within_rank_bounds(spark):
    """A fill is one of the day's values near the middle rank; unfilled rows equal the exact panel."""
    folder = data_dir("odd")
    keys = ["ts_code", "trade_date"]
    exact = jobs.clean_panel(spark, folder).toPandas().set_index(keys)
    approx = jobs.approx_daily_median_fill(spark, folder).toPandas().set_index(keys)
    bars = jobs.ingest_daily_bars(spark, folder).toPandas()
    ratios = jobs.ingest_valuation(spark, folder).toPandas()
    joined = bars.merge(ratios, on=keys).dropna(subset=["volume", "close"])
    raw = joined.set_index(keys)
    for col in ("pe_ttm", "pb"):
        unfilled = raw.index[raw[col].notna()]
        both = unfilled.intersection(approx.index)
        assert both.equals(unfilled.intersection(exact.index).sort_values()) or set(both) == set(
            unfilled.intersection(exact.index)
        )
        assert (approx.loc[both, col] == raw.loc[both, col]).all()
        filled = raw.index[raw[col].isna()].intersection(approx.index)
        for day, group in joined.groupby("trade_date"):
            values = sorted(group[col].dropna())
            n = len(values)
            for key in [k for k in filled if k[1] == day]:
                fill = approx.loc[key, col]
                ranks = [j + 1 for j, v in enumerate(values) if v == fill]
                assert any(abs(j - n / 2) <= 0.01 * n + 1 for j in ranks), (key, fill)
