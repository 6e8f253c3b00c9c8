"""What stocks earn from one rebalance date to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.asof import asof_join


def returns_to_next_date(rows: DataFrame, panel: DataFrame, dates: DataFrame) -> DataFrame:
    """`rows` (ts_code, trade_date, ...) on every rebalance date but the last, with `next_date` and `ret`.

    `ret` is the latest close up to the next of `dates`, over the close on the row's own
    date, minus 1; null without a close that day. `dates` has one row per date.
    """
    steps = dates.select("trade_date", F.lead("trade_date").over(Window.partitionBy().orderBy("trade_date")).alias("next_date"))
    spans = rows.join(F.broadcast(steps.where("next_date IS NOT NULL")), "trade_date")
    closes = panel.select("ts_code", "trade_date", F.col("close").alias("_now"))
    priced = spans.join(closes, ["ts_code", "trade_date"], "left").withColumnsRenamed({"trade_date": "_date", "next_date": "trade_date"})
    later = asof_join(priced, panel, ["ts_code"], "close", "_later")
    return later.withColumnsRenamed({"trade_date": "next_date", "_date": "trade_date"}).withColumn("ret", F.try_divide("_later", "_now") - 1).drop("_now", "_later")
