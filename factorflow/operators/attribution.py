"""Where the portfolio's excess return comes from: the industries it chose, or the stocks within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.horizon import returns_to_next_date
from factorflow.operators.industry import with_industry


def industry_attribution(scores: DataFrame, holdings: DataFrame, panel: DataFrame, industries: DataFrame) -> DataFrame:
    """Allocation and selection effect of each industry on every rebalance date but the last.

    The market is every scored stock, weighted by total market value; without a positive
    value a stock weighs 0. Returns run to the next rebalance date and are null where
    the weights sum to 0. Stocks without an industry form a group of their own, with a
    null code. Over a date's industries both effects add up to the portfolio's return
    minus the market's. A stock whose close is 0 on the date counts as unchanged.
    """
    keys = ["ts_code", "trade_date"]
    dates = scores.select("trade_date").distinct()
    sizes = panel.select(*keys, F.when(F.col("total_mv") > 0, F.col("total_mv")).otherwise(0.0).alias("size"))
    stocks = scores.select(*keys).join(sizes, keys, "left").join(holdings.select(*keys, "weight"), keys, "left")
    earned = with_industry(returns_to_next_date(stocks, panel, dates), industries).withColumn("ret", F.coalesce("ret", F.lit(0.0)))
    groups = earned.groupBy("trade_date", "industry_code").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("portfolio_weight"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("size"),
        F.try_divide(F.sum(F.col("weight") * F.col("ret")), F.sum("weight")).alias("portfolio_return"),
        F.try_divide(F.sum(F.col("size") * F.col("ret")), F.sum("size")).alias("market_return"),
    )
    whole = F.sum("size").over(Window.partitionBy("trade_date"))  # one row per industry
    weighed = groups.withColumn("market_weight", F.coalesce(F.try_divide("size", whole), F.lit(0.0)))
    ours, market = (F.coalesce(c, F.lit(0.0)) for c in ("portfolio_return", "market_return"))
    return weighed.select(
        "trade_date", "industry_code", "portfolio_weight", "market_weight", "portfolio_return", "market_return",
        ((F.col("portfolio_weight") - F.col("market_weight")) * market).alias("allocation"),
        (F.col("portfolio_weight") * (ours - market)).alias("selection"),
    )
