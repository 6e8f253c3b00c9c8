"""Bars that the vendor changed from one delivery to the next.

Adjusted prices are rewritten after splits and dividends. A change between deliveries
tells that stored history rests on an outdated adjustment and must be fetched again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.grouping import keep_latest
from factorflow.operators.ingest import BAR_COLUMNS, BAR_PRECEDENCE, landed_bars


def bar_revisions(stock_daily: DataFrame, fetch_log: DataFrame, intraday_feed: str = "live_bars") -> DataFrame:
    """One row per delivery of a bar that differs from the delivery before it.

    A delivery is what one extract says of a code and date; of several rows, the one
    that the bar load prefers. Rows with an unparsable date and extracts of
    `intraday_feed` do not count. Two nulls are equal; a null and a value differ.
    """
    intraday = fetch_log.where(F.col("feed") == intraday_feed).select("extract_id").distinct()
    rows = landed_bars(stock_daily).where("trade_date IS NOT NULL").join(intraday, "extract_id", "left_anti")
    bar = ["ts_code", "trade_date"]
    deliveries = keep_latest(rows.repartition(*bar), [*bar, "extract_id"], BAR_PRECEDENCE)
    order = Window.partitionBy(*bar).orderBy("fetched_at", "extract_id")
    before = deliveries.withColumn("old", F.lag(F.struct("extract_id", *BAR_COLUMNS)).over(order)).where("old IS NOT NULL")
    differs = [(~F.col(c).eqNullSafe(F.col(f"old.{c}"))).cast("int") for c in BAR_COLUMNS]
    return before.withColumn("changed", reduce(lambda a, b: a + b, differs)).where("changed > 0").select(
        *bar, "extract_id", F.col("old.extract_id").alias("previous_extract_id"), "changed",
        F.col("old.close").alias("old_close"), F.col("close").alias("new_close"), F.col("old.volume").alias("old_volume"), F.col("volume").alias("new_volume"),
    )
