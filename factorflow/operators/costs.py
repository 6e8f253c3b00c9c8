"""Portfolio value after trading costs, and the risk taken to earn it.

Targets take effect on the first trading day after their own date. Then V, cash and
holdings at trade prices, pays `rate` times the value traded, and each target gets its
weight of what is left. Costs thus depend on the value they reduce. Since every
holding is a share of that value, one period only multiplies it:

    growth(k) = 1 + sum_i w(i,k) * (P(i,k+1) / P(i,k) - 1)
    kept(k)   = 1 - rate * sum_i |w(i,k) - share of V that i had before|
    V(k)      = cash * prod_{j<k} growth(j) * kept(j)

so the recurrence is a running product over the periods, not a day-by-day loop. All
tables here are bounded by the calendar and the symbols held, never by the universe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.asof import asof_join

COST_RATE = 0.0005
DAILY_COLUMNS = ("trade_date", "nav", "cost", "benchmark_close", "norm_strategy", "norm_benchmark", "excess")


def trading_days(index_bars: DataFrame, holdings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, trade_date, benchmark_close): index dates from each group's first target date on."""
    first = holdings.groupBy(*keys).agg(F.min("trade_date").alias("_first"))
    days = index_bars.select("trade_date", F.col("close").alias("benchmark_close"))
    return days.join(F.broadcast(first), F.col("trade_date") >= F.col("_first")).drop("_first")


def effective_targets(holdings: DataFrame, days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, trade_date, period): the targets' date, and the period in which they hold, counted from 1.

    Of several target dates that take effect on one day, the last counts. Targets
    dated on or after the last day never take effect.
    """
    signals = holdings.select(*keys, "trade_date").distinct().withColumn("_day", F.lit(None).cast("date"))
    both = signals.unionByName(days.select(*keys, "trade_date", F.col("trade_date").alias("_day")))
    after = Window.partitionBy(*keys).orderBy("trade_date", F.col("_day").isNull()).rowsBetween(1, Window.unboundedFollowing)
    starts = both.withColumn("start", F.first("_day", ignorenulls=True).over(after)).where("_day IS NULL AND start IS NOT NULL")
    counted = starts.groupBy(*keys, "start").agg(F.max("trade_date").alias("trade_date"))
    return counted.withColumn("period", F.row_number().over(Window.partitionBy(*keys).orderBy("start")))


def _trade_prices(probes: DataFrame, bars: DataFrame) -> DataFrame:
    """Add `price` to (ts_code, trade_date): the open that day, else the latest earlier close."""
    opens = bars.where("open > 0").select("ts_code", "trade_date", F.col("open").alias("_open"))
    closes = bars.where("close > 0")
    priced = asof_join(probes.join(opens, ["ts_code", "trade_date"], "left"), closes, ["ts_code"], "close", "_close", inclusive=False)
    return priced.select("ts_code", "trade_date", F.coalesce("_open", "_close").alias("price"))


def value_after_costs(
    panel: DataFrame,
    holdings: DataFrame,
    index_bars: DataFrame,
    initial_cash: float = 1e7,
    rate: float = COST_RATE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """`DAILY_COLUMNS` for every index date from the first target date on.

    `holdings` holds target weights by ts_code and trade_date. The trade price is the
    open, else the latest earlier close; missing, zero and negative prices do not
    count. A target without a trade price stays cash. Shares are fractional.
    """
    days = trading_days(index_bars, holdings, keys)
    periods = effective_targets(holdings, days, keys)
    targets = holdings.join(periods, [*keys, "trade_date"]).select(*keys, "period", "ts_code", "weight", "start")
    bars = panel.select("ts_code", "trade_date", "open", "close").join(holdings.select("ts_code").distinct(), "ts_code", "left_semi")

    ends = periods.select(*keys, (F.col("period") - 1).alias("period"), F.col("start").alias("end"))
    spans = targets.join(ends, [*keys, "period"], "left")
    probes = spans.select("ts_code", F.explode(F.array("start", "end")).alias("trade_date")).where("trade_date IS NOT NULL").distinct()
    prices = _trade_prices(probes, bars)
    at = lambda day, name: prices.select("ts_code", F.col("trade_date").alias(day), F.col("price").alias(name))
    held = spans.join(at("start", "price"), ["ts_code", "start"]).where("price IS NOT NULL").join(at("end", "next_price"), ["ts_code", "end"], "left")
    held = held.withColumn("value", F.col("weight") * F.coalesce(F.col("next_price") / F.col("price"), F.lit(1.0)))

    growth = held.groupBy(*keys, "period").agg((F.lit(1.0) + F.sum(F.col("value") - F.col("weight"))).alias("growth"))
    before = held.join(growth, [*keys, "period"]).select(*keys, (F.col("period") + 1).alias("period"), "ts_code", (F.col("value") / F.col("growth")).alias("had"))
    moved = held.select(*keys, "period", "ts_code", "weight").join(before, [*keys, "period", "ts_code"], "full_outer")
    traded = moved.groupBy(*keys, "period").agg(F.sum(F.abs(F.coalesce("weight", F.lit(0.0)) - F.coalesce("had", F.lit(0.0)))).alias("traded"))
    steps = periods.join(growth, [*keys, "period"], "left").join(traded, [*keys, "period"], "left").select(
        *keys, "period", "start", F.coalesce("growth", F.lit(1.0)).alias("growth"), (F.lit(float(rate)) * F.coalesce("traded", F.lit(0.0))).alias("paid")
    )
    earlier = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    value = F.lit(float(initial_cash)) * F.coalesce(F.product(F.col("growth") * (1 - F.col("paid"))).over(earlier), F.lit(1.0))
    steps = steps.withColumn("value", value).select(*keys, "period", "start", (F.col("value") * F.col("paid")).alias("cost"), (F.col("value") * (1 - F.col("paid"))).alias("capital"))

    calendar = Window.partitionBy(*keys).orderBy("trade_date")
    dated = days.join(steps.withColumnRenamed("start", "trade_date"), [*keys, "trade_date"], "left")
    for column in ("period", "capital"):
        dated = dated.withColumn(column, F.last(column, ignorenulls=True).over(calendar))
    daily = held.select(*keys, "period", "ts_code", "weight", "price").join(dated.select(*keys, "period", "trade_date"), [*keys, "period"])
    daily = asof_join(daily, bars.where("close > 0"), ["ts_code"], "close", "close")
    gains = daily.groupBy(*keys, "trade_date").agg(F.sum(F.col("weight") * (F.coalesce(F.col("close") / F.col("price"), F.lit(1.0)) - 1)).alias("gain"))
    valued = dated.join(gains, [*keys, "trade_date"], "left").select(
        *keys, "trade_date",
        F.coalesce(F.col("capital") * (1 + F.coalesce("gain", F.lit(0.0))), F.lit(float(initial_cash))).alias("nav"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"), "benchmark_close",
    )
    based = lambda c: F.col(c) / F.first(c).over(calendar) * 100
    valued = valued.withColumns({"norm_strategy": based("nav"), "norm_benchmark": based("benchmark_close")})
    return valued.withColumn("excess", F.col("norm_strategy") - F.col("norm_benchmark")).select(*keys, *DAILY_COLUMNS)


def risk_report(daily: DataFrame) -> DataFrame:
    """Per calendar month and for 'all' dates: days with a return, returns, volatility, tracking error, drawdown.

    All but `days` are in percent. Deviations are those of a sample, not annualised,
    and null for fewer than two days. The drawdown compares each value with the
    highest one since the very first date, so a month inherits earlier peaks.
    """
    calendar = Window.partitionBy().orderBy("trade_date")
    change = lambda c: F.col(c) / F.lag(c).over(calendar) - 1
    rows = daily.select(
        "trade_date", change("nav").alias("r"), change("benchmark_close").alias("b"),
        (F.col("nav") / F.max("nav").over(calendar) - 1).alias("below_peak"),
    )
    periods = rows.withColumn("period", F.explode(F.array(F.date_format("trade_date", "yyyy-MM"), F.lit("all"))))
    total = lambda c: (F.coalesce(F.product(1 + F.col(c)), F.lit(1.0)) - 1) * 100
    return periods.groupBy("period").agg(
        F.count("r").alias("days"),
        total("r").alias("total_return"),
        total("b").alias("benchmark_return"),
        (F.stddev_samp("r") * 100).alias("volatility"),
        (F.stddev_samp(F.col("r") - F.col("b")) * 100).alias("tracking_error"),
        (F.min("below_peak") * 100).alias("max_drawdown"),
    ).where("days > 0 OR period = 'all'")
