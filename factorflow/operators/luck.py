"""Whether the picks do better than luck.

Random series pick as many stocks as the strategy on every date. Their mean growth has
a closed form: draws of different dates are independent, and a random set earns the
candidates' mean on average. The share of series that the strategy beats has none and is
estimated from `series` drawn ones. Their number is fixed, so the draws do not grow with
the market; each is a hash of its place, so a recomputed task draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.horizon import returns_to_next_date

#: Series drawn: the share's standard error is at most 0.5 / sqrt(SERIES) = 0.0035.
SERIES = 20_000
#: Series drawn together by one task.
BLOCK = 2_500


def candidate_growth(scores: DataFrame, panel: DataFrame) -> DataFrame:
    """(trade_date, rank, growth): 1 + return to the next rebalance date of each scored stock.

    A stock whose close is 0 on the date counts as unchanged.
    """
    rows = returns_to_next_date(scores.select("ts_code", "trade_date", "rank"), panel, scores.select("trade_date").distinct())
    return rows.select("trade_date", "rank", (1 + F.coalesce("ret", F.lit(0.0))).alias("growth"))


def _random_ranks(n: Column, k: Column, *place: Column) -> Column:
    """`k` different numbers from 1 to `n`, every set equally likely.

    Goes through the last k numbers; each adds a random number up to itself or, where
    that one is taken, itself.
    """

    def add(taken: Column, last: Column) -> Column:
        drawn = F.pmod(F.xxhash64(*place, last), last) + 1
        return F.array_append(taken, F.when(F.array_contains(taken, drawn), last).otherwise(drawn))

    return F.aggregate(F.sequence(n - k + 1, n), F.array().cast("array<bigint>"), add)


def compare_with_luck(candidates: DataFrame, top_n: int = 5, series: int = SERIES, seed: int = 1) -> DataFrame:
    """(trade_date, strategy_growth, expected_growth, share_beaten), from the first date through each.

    `candidates` is the table of `candidate_growth`, its ranks counting from 1 on each
    date; the strategy holds the `top_n` best. Series that grow equally, to within a
    relative 1e-9, count half.
    """
    so_far = Window.partitionBy().orderBy("trade_date")
    dates = candidates.groupBy("trade_date").agg(
        F.count("*").alias("n"), F.avg("growth").alias("mean"), F.avg(F.when(F.col("rank") <= top_n, F.col("growth"))).alias("own")
    ).select(
        "trade_date", "n", F.least("n", F.lit(top_n)).cast("long").alias("k"),
        F.product("own").over(so_far).alias("strategy_growth"), F.product("mean").over(so_far).alias("expected_growth"),
    )
    blocks = dates.select("trade_date", "n", "k", F.explode(F.sequence(F.lit(0), F.lit(series - 1), F.lit(BLOCK))).alias("first")).repartition("trade_date", "first")
    drawn = blocks.select("trade_date", "n", "k", F.explode(F.sequence("first", F.least(F.col("first") + BLOCK, F.lit(series)) - 1)).alias("series"))
    ranks = _random_ranks(F.col("n"), F.col("k"), F.lit(seed), F.col("trade_date"), F.col("series"))
    picks = drawn.select("trade_date", "series", F.explode(ranks).alias("rank"))
    baskets = picks.join(candidates, ["trade_date", "rank"]).groupBy("series", "trade_date").agg(F.avg("growth").alias("growth"))
    grown = baskets.select("trade_date", F.product("growth").over(Window.partitionBy("series").orderBy("trade_date")).alias("growth"))
    compared = grown.join(F.broadcast(dates.select("trade_date", "strategy_growth")), "trade_date")
    gap = F.col("strategy_growth") - F.col("growth")
    equal = F.abs(gap) <= 1e-9 * F.greatest(F.abs("strategy_growth"), F.abs("growth"))
    shares = compared.groupBy("trade_date").agg(F.avg(F.when(equal, 0.5).when(gap > 0, 1.0).otherwise(0.0)).alias("share_beaten"))
    return dates.join(shares, "trade_date").select("trade_date", "strategy_growth", "expected_growth", "share_beaten")
