"""Days on which a member should have a bar and has none, and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions import normalize_code, parse_trade_date
from factorflow.operators.ingest import bad_bar_extracts, universe_codes


def covered_ranges(fetch_log: DataFrame, stock_daily: DataFrame) -> DataFrame:
    """(ts_code, since, until, rejected): date ranges that finished bar requests asked for.

    A range is rejected if every request for it landed an unparsable date, which makes
    the bar load leave its rows out. Requests with an unparsable end are left out.
    """
    finished = fetch_log.where((F.col("feed") == "daily_bars") & F.col("status").isin("ok", "empty")).select(
        "extract_id", normalize_code("symbol").alias("ts_code"), parse_trade_date("range_start").alias("since"), parse_trade_date("range_end").alias("until")
    )
    bad = bad_bar_extracts(stock_daily).withColumn("_bad", F.lit(True))
    judged = finished.where("since IS NOT NULL AND until IS NOT NULL").join(bad, "extract_id", "left")
    return judged.groupBy("ts_code", "since", "until").agg(F.bool_and(F.coalesce("_bad", F.lit(False))).alias("rejected"))


def missing_bars(
    bars: DataFrame, universe: DataFrame, index_bars: DataFrame, fetch_log: DataFrame, stock_daily: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """(ts_code, first_day, last_day, days, cause): longest runs of trading days without a bar, per cause.

    Trading days are the dates of `index_bars` from `start` to `end`, those before a
    member's first bar included. Causes: 'not fetched', no finished request covers the
    day; 'rejected', the load left out all that do; 'no vendor bar', such as a suspension.
    """
    calendar = index_bars.select("trade_date", F.row_number().over(Window.partitionBy().orderBy("trade_date")).alias("_day"))
    expected = universe_codes(universe).select("ts_code", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("trade_date")).join(F.broadcast(calendar), "trade_date")
    gaps = expected.join(bars.select("ts_code", "trade_date"), ["ts_code", "trade_date"], "left_anti")
    asked = covered_ranges(fetch_log, stock_daily).withColumnRenamed("ts_code", "_code")
    covers = (F.col("_code") == F.col("ts_code")) & F.col("trade_date").between(F.col("since"), F.col("until"))
    judged = gaps.join(asked, covers, "left").groupBy("ts_code", "trade_date", "_day").agg(F.bool_and("rejected").alias("rejected"))
    cause = F.when(F.col("rejected").isNull(), "not fetched").when(F.col("rejected"), "rejected").otherwise("no vendor bar")
    place = F.row_number().over(Window.partitionBy("ts_code", "cause").orderBy("_day"))
    runs = judged.withColumn("cause", cause).withColumn("_run", F.col("_day") - place)
    return runs.groupBy("ts_code", "cause", "_run").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"), F.count("*").alias("days")
    ).select("ts_code", "first_day", "last_day", "days", "cause")
