"""Research reports on the selection: factor predictive power and universe changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions import normalize_code
from factorflow.operators.asof import asof_join


def _average_rank(col: str, by: Sequence[str]):
    """Rank of `col` within `by`, ties sharing the average of their positions."""
    low = F.rank().over(Window.partitionBy(*by).orderBy(col))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*by, col))
    return low + (ties - F.lit(1)) / F.lit(2.0)


def forward_returns(
    scores: DataFrame, panel: DataFrame, keys: Sequence[str] = (), horizons: Sequence[int] = (1,)
) -> DataFrame:
    """Each scored stock's return from its close on or before its rebalance date to its
    close on or before the rebalance date `horizon` dates later, for every horizon;
    NULL without such a date or without a price.

    The horizon's end date comes from an equi-join of the rebalance dates (one row
    per date) with themselves on position + horizon; prices are as-of joins.
    """
    dates = scores.select(*keys, "trade_date").distinct()
    numbered = dates.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy("trade_date")))
    steps = numbered.withColumn("horizon", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))
    ends = numbered.select(*keys, F.col("_pos").alias("_end_pos"), F.col("trade_date").alias("end_date"))
    on = [*[steps[k] == ends[k] for k in keys], (steps["_pos"] + steps["horizon"]) == ends["_end_pos"]]
    spans = steps.join(ends, on, "left").select(*[steps[k] for k in keys], steps["trade_date"], "horizon", "end_date")
    rows = scores.join(F.broadcast(spans), [*keys, "trade_date"])
    now = asof_join(rows, panel, [*keys, "ts_code"], "close", "_p0")
    later = asof_join(
        now.withColumnRenamed("trade_date", "_signal").withColumnRenamed("end_date", "trade_date"),
        panel, [*keys, "ts_code"], "close", "_p1",
    )
    return later.select(
        *keys,
        "horizon",
        "ts_code",
        F.col("_signal").alias("trade_date"),
        "composite_score",
        (F.try_divide(F.col("_p1"), F.col("_p0")) - F.lit(1.0)).alias("forward_return"),
    )


def factor_ic(
    scores: DataFrame, panel: DataFrame, keys: Sequence[str] = (), horizons: Sequence[int] = (1,)
) -> DataFrame:
    """Per rebalance date (and horizon): stocks with a forward return and the Spearman
    correlation between composite_score and forward_return (NULL with fewer than two
    stocks or a constant side). Ranks are averaged over ties."""
    fr = forward_returns(scores, panel, keys, horizons).where(F.col("forward_return").isNotNull())
    by = [*keys, "horizon", "trade_date"]
    ranked = fr.select(
        *by,
        _average_rank("composite_score", by).alias("_rs"),
        _average_rank("forward_return", by).alias("_rr"),
    )
    out = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("stocks"),
        F.corr("_rs", "_rr").alias("rank_ic"),
    )
    return out if len(horizons) > 1 else out.drop("horizon")


def factor_decay(scores: DataFrame, panel: DataFrame, horizons: Sequence[int] = (1, 2, 4)) -> DataFrame:
    """Mean and spread of the per-date rank IC at each horizon: how fast the signal fades."""
    ic = factor_ic(scores, panel, horizons=horizons)
    return ic.groupBy("horizon").agg(
        F.count("rank_ic").alias("dates"),
        F.avg("rank_ic").alias("mean_ic"),
        F.stddev_samp("rank_ic").alias("ic_sd"),
    )


def membership_changes(constituents: DataFrame) -> DataFrame:
    """Per index and snapshot after the first: codes that joined and codes that left since
    the previous snapshot. Membership tables are small (one row per member and snapshot)."""
    members = constituents.select("index_code", "snapshot_date", normalize_code("code").alias("code")).distinct()
    snaps = members.select("index_code", "snapshot_date").distinct().withColumn(
        "prev_snapshot", F.lag("snapshot_date").over(Window.partitionBy("index_code").orderBy("snapshot_date"))
    ).where(F.col("prev_snapshot").isNotNull())
    now = members.join(snaps, ["index_code", "snapshot_date"])
    before = members.select(
        "index_code", F.col("snapshot_date").alias("prev_snapshot"), "code", F.lit(True).alias("_was")
    ).join(snaps, ["index_code", "prev_snapshot"])
    both = now.withColumn("_is", F.lit(True)).join(
        before, ["index_code", "snapshot_date", "prev_snapshot", "code"], "full_outer"
    )
    return both.where(F.col("_is").isNull() | F.col("_was").isNull()).select(
        "index_code",
        "snapshot_date",
        "code",
        F.when(F.col("_was").isNull(), "joined").otherwise("left").alias("change"),
    )
