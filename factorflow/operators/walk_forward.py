"""A backtest that chooses its parameters each month from earlier results only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("top_n", "every_days")


def pairs_in_force(curves: DataFrame, holdings: DataFrame, first: tuple[int, int] = (5, 3)) -> DataFrame:
    """(month, top_n, every_days): the pair whose value was highest on the last date before each month.

    `curves` has the daily `nav` of every pair. Months are those with a value or a target.
    Equal values, compared to a ten-thousandth, go to the smaller top_n, then every_days.
    Months without an earlier value take the pair `first`. All tables here are bounded
    by the calendar and the number of pairs.
    """
    month = F.trunc("trade_date", "month").alias("month")
    closing = curves.groupBy(month, *PAIR).agg(F.max_by("nav", "trade_date").alias("nav"))
    best = closing.groupBy("month").agg(F.max(F.struct(F.round("nav", 4).alias("nav"), *[(-F.col(c)).alias(c) for c in PAIR])).alias("best"))
    months = best.select("month").union(holdings.select(month)).distinct().join(best, "month", "left")
    before = Window.partitionBy().orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    chosen = months.withColumn("best", F.last("best", ignorenulls=True).over(before))
    return chosen.select("month", *[F.coalesce(-F.col(f"best.{c}"), F.lit(v)).cast("int").alias(c) for c, v in zip(PAIR, first)])


def walk_forward_targets(holdings: DataFrame, in_force: DataFrame) -> DataFrame:
    """(ts_code, trade_date, weight): each date's targets of the pair in force in its month."""
    dated = holdings.withColumn("month", F.trunc("trade_date", "month"))
    return dated.join(F.broadcast(in_force), ["month", *PAIR]).select("ts_code", "trade_date", "weight")
