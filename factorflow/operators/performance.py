"""Valuing the target holdings against a benchmark index.

The portfolio is valued with table operations instead of a bar-by-bar broker
simulation. A signal on rebalance date s takes effect on the next valuation
date and holds until the next signal takes effect (a holding period). Within
period k, with weights w(i,k) and entry prices P(i,k):

    period_return(k) = sum_i w(i,k) * (X(i,k) / P(i,k) - 1)
    start_capital(k) = initial_cash * prod_{j<k} (1 + period_return(j))
    nav(d)           = start_capital(k) * (1 + sum_i w(i,k) * (C(i,d) / P(i,k) - 1))

P(i,k) is the symbol's open on the period start, else its latest close before
it; X(i,k) is P(i,k+1), or the latest close of the last period. C(i,d) is the
latest close on or before d. Orders fill at P with fractional shares, no costs
and no rejections, so a broker that trades whole shares at the next open and
refuses unfunded orders would report somewhat different values.

All tables here hold one row per date, period or held symbol and date: their
size is bounded by the calendar and the portfolio size, never by the universe.
Groups of `keys` (such as parameter pairs) are valued side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.asof import asof_join
from factorflow.operators.grouping import group_window, present

INDEX_FEED = "\u0000index"


def held_bars(panel: DataFrame, holdings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clean-panel bars of every symbol ever held (per group)."""
    held = holdings.select(*keys, "ts_code").distinct()
    on = [*present(keys, panel), "ts_code"]
    if len(on) == len(keys) + 1:
        return panel.join(held, on, "left_semi")
    return panel.join(held, on, "inner")


def valuation_calendar(bars: DataFrame, index_bars: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Dates on which a held symbol or the index trades, from the day all of them have started.

    `bars` are the held symbols' bars (`held_bars`); each symbol and the index is a feed.
    """
    feeds = bars.select(*keys, "ts_code", "trade_date").unionByName(
        index_bars.select(*keys, F.lit(INDEX_FEED).alias("ts_code"), "trade_date")
    )
    firsts = feeds.groupBy(*keys, "ts_code").agg(F.min("trade_date").alias("_first"))
    dates = feeds.select(*keys, "trade_date").distinct()
    both = dates.withColumn("_first", F.lit(None).cast("date")).unionByName(
        firsts.select(*keys, F.lit(None).cast("date").alias("trade_date"), "_first")
    )
    start = F.max("_first").over(group_window(keys))
    return (
        both.withColumn("_start", start)
        .where(F.col("trade_date").isNotNull() & (F.col("trade_date") >= F.col("_start")))
        .select(*keys, "trade_date")
    )


def _numbered_calendar(calendar: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calendar with idx from 1 in date order and n, the number of dates."""
    w = Window.partitionBy(*keys).orderBy("trade_date")
    return calendar.withColumn("idx", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(group_window(keys))
    )


def holding_periods(holdings: DataFrame, calendar: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(signal_date, start_date, end_date, period) for each signal that takes effect.

    A signal counts when it is a calendar date other than the last. Its period
    starts on the next calendar date and ends the calendar date before the next
    counted signal's start; the last period ends on the last calendar date.
    """
    cal = _numbered_calendar(calendar, keys)
    signals = holdings.select(*keys, F.col("trade_date").alias("signal_date")).distinct()
    counted = signals.join(
        cal.withColumnRenamed("trade_date", "signal_date"), [*keys, "signal_date"]
    ).where(F.col("idx") < F.col("n"))
    w = Window.partitionBy(*keys).orderBy("signal_date")
    spans = counted.select(
        *keys,
        "signal_date",
        (F.col("idx") + 1).alias("start_idx"),
        F.coalesce(F.lead("idx").over(w), F.col("n")).alias("end_idx"),
        F.row_number().over(w).alias("period"),
    )
    starts = cal.select(*keys, F.col("idx").alias("start_idx"), F.col("trade_date").alias("start_date"))
    ends = cal.select(*keys, F.col("idx").alias("end_idx"), F.col("trade_date").alias("end_date"))
    return (
        spans.join(starts, [*keys, "start_idx"])
        .join(ends, [*keys, "end_idx"])
        .select(*keys, "signal_date", "start_date", "end_date", "period", "start_idx", "end_idx")
    )


def _entry_prices(probes: DataFrame, bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `price` to (keys, ts_code, trade_date) probes: the open that day, else the last close before."""
    on = [*keys, "ts_code"]
    opens = bars.select(*on, "trade_date", F.col("open").alias("_open")).where(F.col("_open").isNotNull())
    with_open = probes.join(opens, [*on, "trade_date"], "left")
    before = asof_join(with_open, bars, on, "close", "_prev_close", inclusive=False)
    return before.withColumn("price", F.coalesce("_open", "_prev_close")).drop("_open", "_prev_close")


def priced_targets(
    holdings: DataFrame, periods: DataFrame, bars: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Targets of each period with entry price P and exit price X.

    Columns: keys, period, ts_code, weight, price (P), exit_price (X). Targets
    without an entry price are left out: their weight stays in cash.
    """
    targets = holdings.join(
        periods.select(*keys, F.col("signal_date").alias("trade_date"), "period", "start_date"),
        [*keys, "trade_date"],
    ).select(*keys, "period", "ts_code", "weight", F.col("start_date").alias("trade_date"))
    last = F.max("period").over(group_window(keys))
    nxt = periods.select(*keys, (F.col("period") - 1).alias("period"), F.col("start_date").alias("_next_start"))
    ends = periods.withColumn("_last", last).where(F.col("period") == F.col("_last")).select(
        *keys, "period", F.col("end_date").alias("_end")
    )
    probes = targets.join(nxt, [*keys, "period"], "left").join(ends, [*keys, "period"], "left")
    entry = _entry_prices(probes, bars, keys)
    exit_probe = entry.withColumn("_tp", F.col("trade_date"))
    # exit at the next period's entry price, or at the last close of the final period
    nxt_probe = exit_probe.where(F.col("_next_start").isNotNull()).withColumn("trade_date", F.col("_next_start"))
    nxt_priced = _entry_prices(nxt_probe.drop("price"), bars, keys).withColumnRenamed("price", "exit_price")
    end_probe = exit_probe.where(F.col("_end").isNotNull()).withColumn("trade_date", F.col("_end"))
    end_priced = asof_join(end_probe.drop("price"), bars, [*keys, "ts_code"], "close", "exit_price")
    cols = [*keys, "period", "ts_code", "exit_price"]
    exits = nxt_priced.select(*cols).unionByName(end_priced.select(*cols))
    return (
        entry.where(F.col("price").isNotNull())
        .select(*keys, "period", "ts_code", "weight", "price")
        .join(exits, [*keys, "period", "ts_code"], "left")
    )


def _growth(now: str) -> Column:
    """Price `now` over the entry price; a target entered at a price of 0 keeps its value. NULL without a price now."""
    return F.when(F.col("price") == 0, F.when(F.col(now).isNotNull(), F.lit(1.0))).otherwise(F.try_divide(now, "price"))


def period_returns(
    periods: DataFrame, priced: DataFrame, initial_cash: float = 1e7, keys: Sequence[str] = ()
) -> DataFrame:
    """(signal_date, start_date, period_return, start_capital) per holding period."""
    gains = priced.groupBy(*keys, "period").agg(
        F.sum(F.col("weight") * (_growth("exit_price") - F.lit(1.0))).alias("_r")
    )
    rows = periods.join(gains, [*keys, "period"], "left").withColumn(
        "period_return", F.coalesce("_r", F.lit(0.0))
    )
    earlier = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    growth = F.coalesce(F.product(F.lit(1.0) + F.col("period_return")).over(earlier), F.lit(1.0))
    return rows.withColumn("start_capital", F.lit(float(initial_cash)) * growth).drop("_r")


def rebalance_trades(returns: DataFrame, priced: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Held value, target value and signed trade per symbol at each period start.

    Rows cover symbols targeted in the period or in the previous one; a symbol
    that leaves has target_value 0 and a negative trade.
    """
    cap = returns.select(*keys, "period", "start_date", "start_capital")
    now = priced.join(cap, [*keys, "period"]).select(
        *keys, "period", "ts_code", (F.col("start_capital") * F.col("weight")).alias("target_value")
    )
    before = priced.join(cap, [*keys, "period"]).select(
        *keys,
        (F.col("period") + 1).alias("period"),
        "ts_code",
        (F.col("start_capital") * F.col("weight") * _growth("exit_price")).alias("held_value"),
    )
    before = before.join(cap.select(*keys, "period"), [*keys, "period"], "left_semi")
    pairs = now.join(before, [*keys, "period", "ts_code"], "full_outer").join(
        cap.select(*keys, "period", "start_date"), [*keys, "period"]
    )
    held = F.coalesce("held_value", F.lit(0.0))
    target = F.coalesce("target_value", F.lit(0.0))
    return pairs.select(
        *keys,
        F.col("start_date").alias("trade_date"),
        "ts_code",
        held.alias("held_value"),
        target.alias("target_value"),
        (target - held).alias("trade_value"),
    )


def _calendar_periods(calendar: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calendar dates with the period they fall in (NULL before the first period)."""
    cal = _numbered_calendar(calendar, keys)
    spans = periods.select(*keys, "period", F.explode(F.sequence("start_idx", "end_idx")).alias("idx"))
    return cal.join(spans, [*keys, "idx"], "left").select(*keys, "trade_date", "period")


def evaluate_portfolio(
    calendar: DataFrame,
    periods: DataFrame,
    returns: DataFrame,
    priced: DataFrame,
    bars: DataFrame,
    index_bars: DataFrame,
    initial_cash: float = 1e7,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Daily nav and benchmark close, both rebased to 100, and the excess in points."""
    dated = _calendar_periods(calendar, periods, keys)
    daily_targets = priced.join(dated.where(F.col("period").isNotNull()), [*keys, "period"])
    closes = asof_join(daily_targets, bars, [*keys, "ts_code"], "close", "_c")
    moves = closes.groupBy(*keys, "trade_date").agg(
        F.sum(F.col("weight") * (_growth("_c") - F.lit(1.0))).alias("_move")
    )
    cap = returns.select(*keys, "period", "start_capital")
    nav = (
        dated.join(cap, [*keys, "period"], "left")
        .join(moves, [*keys, "trade_date"], "left")
        .select(
            *keys,
            "trade_date",
            F.when(F.col("period").isNull(), F.lit(float(initial_cash)))
            .otherwise(F.col("start_capital") * (F.lit(1.0) + F.coalesce("_move", F.lit(0.0))))
            .alias("nav"),
        )
    )
    bench = asof_join(nav, index_bars, present(keys, index_bars), "close", "benchmark_close")
    order = Window.partitionBy(*keys).orderBy("trade_date")
    first = lambda c: F.first(c).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = bench.withColumn("norm_strategy", F.col("nav") / first("nav") * F.lit(100.0)).withColumn(
        "norm_benchmark", F.col("benchmark_close") / first("benchmark_close") * F.lit(100.0)
    )
    return out.withColumn("excess", F.col("norm_strategy") - F.col("norm_benchmark")).select(
        *keys, "trade_date", "nav", "benchmark_close", "norm_strategy", "norm_benchmark", "excess"
    )


def performance_summary(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Start and end capital, strategy and index return in percent, and the excess.

    No row unless both first values are positive.
    """
    agg = daily.groupBy(*keys).agg(
        F.min_by("nav", "trade_date").alias("initial_value"),
        F.max_by("nav", "trade_date").alias("final_value"),
        F.min_by("benchmark_close", "trade_date").alias("_b0"),
        F.max_by("benchmark_close", "trade_date").alias("_b1"),
    )
    pct = lambda a, b: (F.col(b) / F.col(a) - F.lit(1.0)) * F.lit(100.0)
    return (
        agg.where((F.col("initial_value") > 0) & (F.col("_b0") > 0))
        .select(
            *keys,
            "initial_value",
            "final_value",
            pct("initial_value", "final_value").alias("total_return"),
            pct("_b0", "_b1").alias("benchmark_return"),
        )
        .withColumn("excess_return", F.col("total_return") - F.col("benchmark_return"))
    )


def asof_prices(bars: DataFrame, holdings: DataFrame, calendar: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(ts_code, trade_date, close): each held symbol's latest close on every calendar date.

    Probe rows are one per held symbol and calendar date, generated by exploding
    the calendar's day range per symbol and keeping trading days.
    """
    span = calendar.groupBy(*keys).agg(F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi"))
    held = holdings.select(*keys, "ts_code").distinct()
    # carry the span onto every held symbol of the group without a join
    rows = held.withColumn("_lo", F.lit(None).cast("date")).withColumn("_hi", F.lit(None).cast("date"))
    rows = rows.unionByName(span.withColumn("ts_code", F.lit(None).cast("string")))
    whole = group_window(keys)
    held = (
        rows.withColumn("_lo", F.max("_lo").over(whole))
        .withColumn("_hi", F.max("_hi").over(whole))
        .where(F.col("ts_code").isNotNull())
    )
    probes = held.select(*keys, "ts_code", F.explode(F.sequence("_lo", "_hi")).alias("trade_date")).join(
        F.broadcast(calendar), [*keys, "trade_date"], "left_semi"
    )
    return asof_join(probes, bars, [*keys, "ts_code"], "close", "close").select(*keys, "ts_code", "trade_date", "close")
