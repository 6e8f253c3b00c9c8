"""The clean symbol-by-day panel.

Bars are joined with valuation ratios; bars without volume or close are
dropped; missing ratios are filled with the day's median; ratio outliers are
dropped; an estimated market cap is added. The order is part of the
definition: the median sees the outliers, and the bounds see the fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.operators.ingest import BAR_COLUMNS, RATIO_COLUMNS
from factorflow.operators.wide_days import medians, number_rows

PANEL_COLUMNS = ("ts_code", "trade_date", *BAR_COLUMNS, *RATIO_COLUMNS, "market_cap")
# Ratios filled with the day's median, and their open bounds.
RATIO_BOUNDS = {"pe_ttm": (0.0, 100.0), "pb": (0.0, 20.0)}


def join_bars_valuation(bars: DataFrame, valuation: DataFrame) -> DataFrame:
    """Inner equi-join on (ts_code, trade_date); NULL keys never match."""
    return bars.select("ts_code", "trade_date", *BAR_COLUMNS).join(
        valuation.select("ts_code", "trade_date", *RATIO_COLUMNS), ["ts_code", "trade_date"], "inner"
    )


def attach_groups(panel: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy each panel row into every group (e.g. index) whose members hold its symbol."""
    if not keys:
        return panel
    groups = members.select(*keys, F.col("code").alias("ts_code")).distinct()
    return panel.join(groups, "ts_code", "inner")


def daily_median_fill(
    panel: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), approx_accuracy: int | None = None
) -> DataFrame:
    """Fill NULLs of `columns` with the median of that date's non-NULL values.

    The medians, one small row per date, are joined back by date; their number is
    bounded by the days in the window, so they are broadcast. `approx_accuracy` switches
    to `percentile_approx`, whose sketch has bounded memory for very wide days;
    it returns a value of the column within 1/accuracy of the middle rank.
    """
    by = [*keys, "trade_date"]
    if approx_accuracy is None:
        fills = medians(panel, columns, by)
    else:
        fills = panel.groupBy(*by).agg(*[F.percentile_approx(c, 0.5, approx_accuracy).alias(c) for c in columns])
    fills = fills.withColumnsRenamed({c: f"_fill_{c}" for c in columns})
    out = panel.join(F.broadcast(fills), by, "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_fill_{c}")))
    return out.drop(*[f"_fill_{c}" for c in columns])


def market_cap(close: str = "close", volume: str = "volume", turnover: str = "turnover"):
    """Estimated market cap close * volume / turnover * 100; NULL when turnover is 0 or NULL."""
    return F.try_divide(F.col(close) * F.col(volume), F.col(turnover)) * F.lit(100.0)


def complete_bars(
    bars: DataFrame, valuation: DataFrame, members: DataFrame | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Bars with their ratios, without bars that lack volume or close; with `keys`, one copy per group."""
    joined = join_bars_valuation(bars, valuation).dropna(subset=["volume", "close"])
    return attach_groups(joined, members, keys)


def fill_and_bound(rows: DataFrame, keys: Sequence[str] = (), approx_accuracy: int | None = None) -> DataFrame:
    """Complete bars to the clean panel: fill, bounds, market cap.

    The rows are read twice, for the medians and for the panel, so they should be stored.
    """
    filled = daily_median_fill(rows, list(RATIO_BOUNDS), keys, approx_accuracy)
    in_bounds = F.lit(True)
    for c, (lo, hi) in RATIO_BOUNDS.items():
        in_bounds = in_bounds & (F.col(c) > lo) & (F.col(c) < hi)
    out = filled.where(in_bounds).withColumn("market_cap", market_cap())
    return out.select(*keys, *PANEL_COLUMNS)


def clean_panel(
    bars: DataFrame,
    valuation: DataFrame,
    members: DataFrame | None = None,
    keys: Sequence[str] = (),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Bars and ratios to the clean panel: join, drop, fill, bounds, market cap.

    With `keys` (and `members` carrying them) the panel is built per group, so
    medians are taken within each group's own cross-section.
    """
    return fill_and_bound(complete_bars(bars, valuation, members, keys), keys, approx_accuracy)


def sort_panel(panel: DataFrame) -> DataFrame:
    """(row_num, trade_date, ts_code): the export order, date then symbol."""
    return number_rows(panel.select("trade_date", "ts_code"), "trade_date", "ts_code").select(
        "row_num", "trade_date", "ts_code"
    )
