"""How much picking from today's index members flatters a strategy.

Members that failed have left the index, so a selection from the latest list never
meets them. The report picks twice on each date: from the latest members, and from
those of the snapshot that was in force then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions import normalize_code
from factorflow.operators.horizon import returns_to_next_date
from factorflow.operators.portfolio import build_portfolio, factors_on_dates, rebalance_scores


def candidates(constituents: DataFrame, dates: DataFrame, index_code: str) -> DataFrame:
    """(basis, trade_date, ts_code): members on the latest snapshot, and on the one in force on each date."""
    members = constituents.where(F.col("index_code") == index_code).select("snapshot_date", normalize_code("code").alias("ts_code")).distinct()
    snapshots = members.select("snapshot_date").distinct()
    order = Window.partitionBy().orderBy("snapshot_date")
    snapshots = snapshots.select("snapshot_date", F.lead("snapshot_date").over(order).alias("until"))
    spans = snapshots.select(F.lit("then").alias("basis"), "snapshot_date", F.col("snapshot_date").alias("since"), "until")
    spans = spans.unionByName(snapshots.where("until IS NULL").select(F.lit("latest").alias("basis"), "snapshot_date", F.lit(None).cast("date").alias("since"), "until"))
    in_force = F.coalesce(F.col("trade_date") >= F.col("since"), F.lit(True)) & F.coalesce(F.col("trade_date") < F.col("until"), F.lit(True))
    return dates.select("trade_date").join(F.broadcast(spans), in_force).join(members, "snapshot_date").select("basis", "trade_date", "ts_code")


def survivorship_bias(
    panel: DataFrame, factors: DataFrame, dates: DataFrame, constituents: DataFrame, index_code: str = "000300", top_n: int = 5
) -> DataFrame:
    """(trade_date, return_latest, return_then, shared) for every rebalance date but the last.

    `panel`, `factors` and `dates` cover every symbol, member or not. Returns are the
    mean over the picks until the next rebalance date, in percent, and null without
    picks; `shared` counts stocks picked both times.
    """
    rows = factors_on_dates(factors, dates).join(candidates(constituents, dates, index_code), ["trade_date", "ts_code"])
    picks = build_portfolio(rebalance_scores(rows, dates, ["basis"]), top_n, ["basis"])
    earned = returns_to_next_date(picks, panel, dates)
    both = earned.groupBy("trade_date", "ts_code").agg(F.count("*").alias("bases")).groupBy("trade_date").agg(F.count_if(F.col("bases") == 2).alias("shared"))
    mean = lambda basis: (F.avg(F.when(F.col("basis") == basis, F.col("ret"))) * 100).alias(f"return_{basis}")
    means = earned.groupBy("trade_date").agg(mean("latest"), mean("then"))
    last = dates.agg(F.max("trade_date").alias("last"))
    every = dates.join(F.broadcast(last), F.col("trade_date") < F.col("last")).select("trade_date")
    return every.join(means, "trade_date", "left").join(both, "trade_date", "left").select(
        "trade_date", "return_latest", "return_then", F.coalesce("shared", F.lit(0)).cast("long").alias("shared")
    )
