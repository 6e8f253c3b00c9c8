"""One job per report, each a function of (spark, folder of landed tables).

Every job runs the pipeline with a fresh stage store under the session's
`spark.checkpoint.dir`: the stages it needs and its report are committed there
as tables, and the returned DataFrame reads the report back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.operators import (
    attribution,
    cleaning,
    costs,
    coverage,
    factor_table,
    factor_weights,
    factors,
    industry,
    ingest,
    luck,
    performance,
    portfolio,
    research,
    revisions,
    survivorship,
    walk_forward,
    wide_days,
)
from factorflow.plans.pipeline import BAR_OUTPUT, VALUATION_OUTPUT, Pipeline
from factorflow.settings import Settings
from factorflow.sources import csv_tables, vendor_files
from factorflow.sources.landed import LandedTables
from factorflow.sources.store import StageStore
from factorflow.sources.versions import VersionedTable

log = logging.getLogger(__name__)

PANEL_OUTPUT = list(cleaning.PANEL_COLUMNS)
FACTOR_OUTPUT = list(factors.FACTOR_COLUMNS)
DAILY_OUTPUT = ["trade_date", "nav", "benchmark_close", "norm_strategy", "norm_benchmark", "excess"]
SUMMARY_OUTPUT = ["initial_value", "final_value", "total_return", "benchmark_return", "excess_return"]


def pipeline(spark: SparkSession, folder: str, job: str, settings: Settings = Settings(), keys=()) -> Pipeline:
    """A pipeline over `folder` with a fresh store for one run of `job`."""
    return Pipeline(spark, folder, settings, StageStore.fresh(spark, job), keys, commit_stages=True)


def _report(p: Pipeline, name: str, df: DataFrame) -> DataFrame:
    """Commit a report table to the pipeline's store, release the stages, and read it back."""
    return p.commit(name, df)


# ---- ingest -----------------------------------------------------------------
def ingest_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Members of index 000300 on its latest snapshot, one row per normalized code."""
    p = pipeline(spark, folder, "ingest_universe")
    return _report(p, "universe", p.universe.select("code", "name", "position"))


def limit_universe(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first `n` universe members in vendor order."""
    p = pipeline(spark, folder, "limit_universe")
    return _report(p, "limited_universe", ingest.limit_universe(p.universe, n))


def ingest_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table: one bar per member and date in the window, latest delivery."""
    p = pipeline(spark, folder, "ingest_daily_bars")
    return _report(p, "bars", p.bars).select(*BAR_OUTPUT)


def load_vendor_files(spark: SparkSession, folder: str, vendor_folder: str) -> DataFrame:
    """The bar table from a folder of per-symbol vendor files.

    Files that cannot be loaded are written to the table `rejected_files` beside it and
    reported as a warning; the others load.
    """
    p = pipeline(spark, folder, "load_vendor_files")
    rows, rejected = vendor_files.scan_vendor_files(spark, vendor_folder)
    rejected = p.store.stage("rejected_files", lambda: rejected)
    count = rejected.count()
    if count:
        some = ", ".join(f"{r['file']} ({r['reason']})" for r in rejected.orderBy("file").limit(5).collect())
        log.warning("%d vendor files were left out, listed in %s: %s", count, p.store.path("rejected_files"), some)
    rows = p.store.stage("vendor_rows", lambda: rows)
    bars = ingest.ingest_daily_bars(rows, p.universe, p.settings.start, p.settings.end)
    return _report(p, "bars", bars)


def ingest_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """The valuation table: one ratio row per member and date in the window, latest delivery."""
    p = pipeline(spark, folder, "ingest_valuation")
    return _report(p, "valuation", p.valuation).select(*VALUATION_OUTPUT)


def ingest_index_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark index bars (sh000300) in the window, one row per date."""
    p = pipeline(spark, folder, "ingest_index_bars")
    return _report(p, "index_bars", p.index_bars)


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per universe member: whether bars and ratios landed, and the bar days loaded."""
    p = pipeline(spark, folder, "ingest_status")
    return _report(p, "ingest_status", p.status)


def validate_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of landed bar rows the bar load leaves out, with the first reason."""
    p = pipeline(spark, folder, "validate_daily_bars")
    s = p.settings
    rows = ingest.validate_daily_bars(p.landed.stock_daily, p.universe, s.start, s.end)
    return _report(p, "bar_quarantine", rows)


def validate_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of landed valuation rows the valuation load does not keep, with the first reason."""
    p = pipeline(spark, folder, "validate_valuation")
    s = p.settings
    rows = ingest.validate_valuation(p.landed.valuation, p.universe, s.start, s.end)
    return _report(p, "valuation_quarantine", rows)


def fetch_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per download request: reported row count against the rows landed under its extract id."""
    t = LandedTables(spark, folder)
    return ingest.fetch_log_reconcile(t.fetch_log, t.stock_daily, t.valuation, t.index_daily)


def resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol and feed pairs to fetch again after a stopped or failed run."""
    return ingest.resume_plan(LandedTables(spark, folder).fetch_log)


# ---- panel ------------------------------------------------------------------
def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel: joined, completed, median-filled, bounded, with market cap."""
    p = pipeline(spark, folder, "clean_panel")
    return _report(p, "clean_panel", p.clean).select(*PANEL_OUTPUT)


def approx_daily_median_fill(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """The clean panel with approximate daily medians for the ratio fill."""
    p = pipeline(spark, folder, "approx_daily_median_fill")
    panel = cleaning.fill_and_bound(p.complete_bars, approx_accuracy=accuracy)
    return _report(p, "clean_panel_approx", panel.select(*PANEL_OUTPUT))


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Row numbers of the clean panel in (trade_date, ts_code) order."""
    p = pipeline(spark, folder, "sort_panel")
    return _report(p, "sorted_panel", cleaning.sort_panel(p.clean))


def export_clean_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean panel as sorted, headered CSV and read it back with row numbers."""
    p = pipeline(spark, folder, "export_clean_panel_csv")
    panel = p.clean.select(*PANEL_OUTPUT)
    types = csv_tables.schema_types(panel)
    path = p.store.replace(
        "clean_panel_csv",
        csv_tables.sorted_for_export(panel, ["trade_date", "ts_code"]),
        fmt="csv",
        options=csv_tables.CSV_WRITE_OPTIONS,
    )
    p.release()
    back = csv_tables.read_typed_csv(spark, path, types)
    return wide_days.number_rows(back, "trade_date", "ts_code").select("row_num", *PANEL_OUTPUT)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean-panel row's return from the symbol's previous row."""
    p = pipeline(spark, folder, "daily_returns")
    return _report(p, "daily_returns", factors.daily_returns(p.clean))


# ---- factors ----------------------------------------------------------------
def factor_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Value, ten-row momentum and ten-row per-symbol low volatility."""
    p = pipeline(spark, folder, "factor_panel")
    return _report(p, "factor_table", p.factors).select(*FACTOR_OUTPUT)


def factor_panel_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Factors with volatility over ten consecutive rows of the whole panel."""
    p = pipeline(spark, folder, "factor_panel_as_coded", Settings(vol_scope="panel"))
    return _report(p, "factor_table", p.factors).select(*FACTOR_OUTPUT)


def factor_panel_incremental(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 4, 1),
    end: dt.date = dt.date(2024, 4, 30),
) -> DataFrame:
    """Factors of one month, appended to a factor table that holds the months before it.

    The table is first filled up to the month. The month itself then loads and cleans only
    its own bars and takes each symbol's last rows from beside the table.
    """
    store = StageStore.fresh(spark, "factor_panel_incremental")
    before = start - dt.timedelta(days=1)
    for span in ({"end": before}, {"start": start, "end": end}):
        p = pipeline(spark, folder, "factor_months", Settings().with_(**span))
        factor_table.append_factors(store, "factor_table", p.clean, p.settings.momentum_rows, p.settings.vol_rows)
    stored = VersionedTable(store, "factor_table").read()
    return stored.where(F.col("trade_date").between(F.lit(start), F.lit(end))).select(*FACTOR_OUTPUT)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last factor date."""
    p = pipeline(spark, folder, "date_bounds")
    return _report(p, "date_bounds", portfolio.date_bounds(p.factors))


# ---- selection --------------------------------------------------------------
def rebalance_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every third calendar day from the first factor date, where factor rows exist."""
    p = pipeline(spark, folder, "rebalance_dates")
    return _report(p, "rebalance_dates", p.rebalance_dates)


def rebalance_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per rebalance date: factor z-scores, their sum and the rank of each stock."""
    p = pipeline(spark, folder, "rebalance_scores")
    return _report(p, "scores", p.scores)


def build_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The holdings table: the five best stocks per rebalance date at weight 0.2."""
    p = pipeline(spark, folder, "build_portfolio")
    return _report(p, "holdings", p.holdings)


def held_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol held at least once."""
    p = pipeline(spark, folder, "held_symbols")
    return _report(p, "held_symbols", portfolio.held_symbols(p.holdings))


def exited_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols sold out at each rebalance."""
    p = pipeline(spark, folder, "exited_positions")
    return _report(p, "exited_positions", portfolio.exited_positions(p.holdings))


def holding_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols entered and exited and one-way weight turnover at each rebalance."""
    p = pipeline(spark, folder, "holding_turnover")
    return _report(p, "holding_turnover", portfolio.holding_turnover(p.holdings))


def multi_index_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The selection run within each index's own universe, in one plan keyed by index."""
    p = pipeline(spark, folder, "multi_index_selection", keys=("index_code",))
    return _report(p, "holdings", p.holdings.select("index_code", "ts_code", "trade_date", "weight"))


def multi_index_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Each index's own selection valued against that index, in one plan keyed by index."""
    p = pipeline(spark, folder, "multi_index_performance", keys=("index_code",))
    return _report(p, "summary", p.summary.select("index_code", *SUMMARY_OUTPUT))


def vol_scope_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Picks under per-symbol and as-coded volatility, and how many they share, per rebalance date."""
    a = pipeline(spark, folder, "vol_scope_overlap")
    b = a.with_settings(vol_scope="panel")
    report = portfolio.pick_overlap(a.holdings, b.holdings, a.rebalance_dates, b.rebalance_dates)
    return _report(a, "vol_scope_overlap", report)


def factor_ic(spark: SparkSession, folder: str) -> DataFrame:
    """Per rebalance date: how well the composite score ranks the next period's returns."""
    p = pipeline(spark, folder, "factor_ic")
    return _report(p, "factor_ic", research.factor_ic(p.scores, p.clean))


def factor_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rank IC of the composite score at 1, 2 and 4 rebalance periods ahead."""
    p = pipeline(spark, folder, "factor_decay")
    return _report(p, "factor_decay", research.factor_decay(p.scores, p.clean))


def membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per index: codes that joined or left between consecutive membership snapshots."""
    p = pipeline(spark, folder, "membership_changes")
    return _report(p, "membership_changes", research.membership_changes(p.landed.index_constituents))


# ---- valuation --------------------------------------------------------------
def valuation_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Dates the portfolio is valued on."""
    p = pipeline(spark, folder, "valuation_calendar")
    return _report(p, "calendar", p.calendar)


def holding_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each rebalance signal takes effect and until when."""
    p = pipeline(spark, folder, "holding_periods")
    return _report(p, "holding_periods", p.periods.select("signal_date", "start_date", "end_date"))


def asof_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each held symbol's latest close on every valuation date."""
    p = pipeline(spark, folder, "asof_prices")
    return _report(p, "asof_prices", performance.asof_prices(p.held_bars, p.holdings, p.calendar))


def period_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return and starting capital of each holding period."""
    p = pipeline(spark, folder, "period_returns")
    return _report(p, "period_returns", p.period_returns.select("signal_date", "start_date", "period_return", "start_capital"))


def rebalance_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Held value, target value and signed trade per symbol at each rebalance."""
    p = pipeline(spark, folder, "rebalance_trades")
    return _report(p, "rebalance_trades", performance.rebalance_trades(p.period_returns, p.priced_targets))


def evaluate_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The daily comparison table: nav and index, rebased to 100, and the excess."""
    p = pipeline(spark, folder, "evaluate_portfolio")
    return _report(p, "daily_comparison", p.daily.select(*DAILY_OUTPUT))


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end capital, strategy and index return, and the excess return."""
    p = pipeline(spark, folder, "performance_summary")
    return _report(p, "summary", p.summary.select(*SUMMARY_OUTPUT))


def _sweep_holdings(p: Pipeline, sizes: tuple[int, ...], spacings: tuple[int, ...]) -> DataFrame:
    """Target weights of every portfolio size and rebalance spacing, keyed by (top_n, every_days)."""
    grids = p._stage("sweep_dates", lambda: portfolio.rebalance_dates(p.factors, list(spacings)))
    scores = p._stage("sweep_scores", lambda: portfolio.rebalance_scores(p.factors, grids.select("trade_date").distinct()))
    return p._stage(
        "sweep_holdings",
        lambda: portfolio.build_portfolio_sizes(scores.join(grids, "trade_date"), sizes, ["every_days"]),
    )


def portfolio_param_sweep(
    spark: SparkSession,
    folder: str,
    sizes: tuple[int, ...] = (3, 5, 10),
    spacings: tuple[int, ...] = (1, 3, 7),
) -> DataFrame:
    """Performance summary for every portfolio size and rebalance spacing, valued side by side.

    The z-scores of a date do not depend on the parameters, so they are
    computed once over the union of all grids; holdings, calendars, periods
    and values are then keyed by (top_n, every_days).
    """
    keys = ("top_n", "every_days")
    p = pipeline(spark, folder, "portfolio_param_sweep")
    stage = p._stage
    holdings = _sweep_holdings(p, sizes, spacings)
    pairs = F.array(*[F.struct(F.lit(n).alias("top_n"), F.lit(d).alias("every_days")) for n in sizes for d in spacings])
    index = p.index_bars.withColumn("_pair", F.explode(pairs)).select("_pair.*", *p.index_bars.columns)
    bars = stage("sweep_held_bars", lambda: performance.held_bars(p.clean, holdings, keys))
    cal = stage("sweep_calendar", lambda: performance.valuation_calendar(bars, index, keys))
    periods = stage("sweep_periods", lambda: performance.holding_periods(holdings, cal, keys))
    priced = stage("sweep_priced", lambda: performance.priced_targets(holdings, periods, bars, keys))
    cash = p.settings.initial_cash
    returns = stage("sweep_returns", lambda: performance.period_returns(periods, priced, cash, keys))
    daily = stage(
        "sweep_daily",
        lambda: performance.evaluate_portfolio(cal, periods, returns, priced, bars, index, cash, keys),
    )
    summary = performance.performance_summary(daily, keys)
    return _report(p, "sweep_summary", summary.select(
        F.col("top_n").cast("int"), F.col("every_days").cast("int"), *SUMMARY_OUTPUT
    ))


def evaluate_after_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Daily portfolio value after trading costs, against the benchmark index."""
    p = pipeline(spark, folder, "evaluate_after_costs")
    return _report(p, "daily_after_costs", costs.value_after_costs(p.clean, p.holdings, p.index_bars, p.settings.initial_cash))


def risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return, volatility, tracking error and drawdown after costs, per month and overall."""
    p = pipeline(spark, folder, "risk_report")
    daily = p.store.stage("daily_after_costs", lambda: costs.value_after_costs(p.clean, p.holdings, p.index_bars, p.settings.initial_cash))
    return _report(p, "risk_report", costs.risk_report(daily))


def walk_forward_backtest(
    spark: SparkSession,
    folder: str,
    sizes: tuple[int, ...] = (3, 5, 10),
    spacings: tuple[int, ...] = (1, 3, 7),
) -> DataFrame:
    """Daily value after costs when size and spacing are chosen each month from earlier results.

    Raises ValueError if no rebalance date has a factor row.
    """
    p = pipeline(spark, folder, "walk_forward_backtest")
    stage, cash = p.store.stage, p.settings.initial_cash
    holdings = _sweep_holdings(p, sizes, spacings)
    if holdings.isEmpty():
        raise ValueError("no rebalance date has a factor row: check the date window, the universe and the landed tables")
    curves = stage("curves", lambda: costs.value_after_costs(p.clean, holdings, p.index_bars, cash, keys=walk_forward.PAIR))
    in_force = stage("pairs_in_force", lambda: walk_forward.pairs_in_force(curves, holdings))
    targets = stage("walk_forward_targets", lambda: walk_forward.walk_forward_targets(holdings, in_force))
    daily = costs.value_after_costs(p.clean, targets, p.index_bars, cash).withColumn("month", F.trunc("trade_date", "month"))
    return _report(p, "walk_forward", daily.join(F.broadcast(in_force), "month").select(
        "trade_date", *walk_forward.PAIR, "nav", "cost", "benchmark_close"
    ))


# ---- what the selection rests on ----------------------------------------------
def survivorship_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Returns of picks from the latest index members and from the members at the time."""
    p = pipeline(spark, folder, "survivorship_bias")
    s, stage = p.settings, p.store.stage
    bars = stage("every_bar", lambda: ingest.ingest_daily_bars(p.landed.stock_daily, None, s.start, s.end))
    ratios = stage("every_ratio", lambda: ingest.ingest_valuation(p.landed.valuation, None, s.start, s.end))
    panel = stage("every_panel", lambda: cleaning.clean_panel(bars, ratios))
    scored = stage("every_factor", lambda: factors.factor_panel(panel, (), s.momentum_rows, s.vol_rows))
    dates = stage("dates", lambda: portfolio.rebalance_dates(scored, s.every_days))
    bias = survivorship.survivorship_bias(panel, scored, dates, p.landed.index_constituents, s.index_code, s.top_n)
    return _report(p, "survivorship_bias", bias)


def sector_neutral_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Factor scores within each industry, with the industry's ratio medians."""
    p = pipeline(spark, folder, "sector_neutral_scores")
    return _report(p, "sector_scores", industry.sector_neutral_scores(p.factors, p.clean, p.rebalance_dates, p.landed.stock_industry))


def learn_factor_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Factor weights learned from earlier returns, and the picks under them, per rebalance date."""
    p = pipeline(spark, folder, "learn_factor_weights")
    return _report(p, "factor_weights", factor_weights.learn_factor_weights(p.scores, p.clean, p.settings.top_n))


def industry_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Excess return over the market split into the choice of industries and of stocks within them."""
    p = pipeline(spark, folder, "industry_attribution")
    return _report(p, "attribution", attribution.industry_attribution(p.scores, p.holdings, p.clean, p.landed.stock_industry))


def random_picks_test(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of the picks against that of randomly picked stocks, through each rebalance date."""
    p = pipeline(spark, folder, "random_picks_test")
    candidates = p.store.stage("candidate_growth", lambda: luck.candidate_growth(p.scores, p.clean))
    return _report(p, "random_picks", luck.compare_with_luck(candidates, p.settings.top_n))


def missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of trading days on which an index member has no bar, with the cause."""
    p = pipeline(spark, folder, "missing_bars")
    s, landed = p.settings, p.landed
    return _report(p, "missing_bars", coverage.missing_bars(p.bars, p.universe, p.index_bars, landed.fetch_log, landed.stock_daily, s.start, s.end))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that the vendor changed between deliveries."""
    p = pipeline(spark, folder, "bar_revisions")
    return _report(p, "bar_revisions", revisions.bar_revisions(p.landed.stock_daily, p.landed.fetch_log))


# ---- whole run --------------------------------------------------------------
def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows produced by each stage, in one aggregate over the tagged stage tables."""
    p = pipeline(spark, folder, "stage_counts")
    tagged = [
        (p.universe.select(F.col("code").alias("ts_code")), "members"),
        (p.bars.select("ts_code"), "bars"),
        (p.valuation.select("ts_code"), "valuation"),
        (p.clean.select("ts_code"), "clean"),
        (p.factors.select("ts_code"), "factors"),
        (p.rebalance_dates.select(F.lit(None).cast("string").alias("ts_code")), "rebalance"),
        (p.holdings.select("ts_code"), "holdings"),
        (p.index_bars.select(F.lit(None).cast("string").alias("ts_code")), "index"),
    ]
    union = None
    for df, name in tagged:
        df = df.withColumn("_stage", F.lit(name))
        union = df if union is None else union.unionByName(df)
    n = lambda name: F.count_if(F.col("_stage") == name).cast("bigint")
    counts = union.agg(
        n("members").alias("members"),
        F.count_distinct(F.when(F.col("_stage") == "bars", F.col("ts_code"))).cast("bigint").alias("bar_symbols"),
        n("bars").alias("bar_rows"),
        n("valuation").alias("valuation_rows"),
        n("clean").alias("clean_rows"),
        n("factors").alias("factor_rows"),
        n("rebalance").alias("rebalance_dates"),
        n("holdings").alias("holdings"),
        n("index").alias("index_rows"),
    )
    return _report(p, "stage_counts", counts)
