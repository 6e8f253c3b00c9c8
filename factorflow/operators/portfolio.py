"""From factors to target holdings.

Every `every_days` calendar days from the first factor date, stocks are
standardised per factor across that date's cross-section, scored by the sum of
their z-scores, and the `top_n` best are held at weight 1 / top_n each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.grouping import present

DEFAULT_FACTORS = ("value", "momentum", "low_vol")


def date_bounds(factors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First and last factor date (per group). Both NULL for an empty panel without keys."""
    return factors.groupBy(*keys).agg(
        F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date")
    )


def rebalance_dates(
    factors: DataFrame, every_days: int | Sequence[int] = 3, keys: Sequence[str] = ()
) -> DataFrame:
    """Grid dates min_date + k * every_days that have factor rows.

    Dates without factor rows (weekends, closures) are dropped, not moved. With
    a list of spacings the output carries an `every_days` column, one grid per
    spacing. The grid has at most one row per calendar day of the span.
    """
    bounds = date_bounds(factors, keys)
    if isinstance(every_days, int):
        spacing = F.lit(every_days)
        extra: list[str] = []
    else:
        bounds = bounds.withColumn("every_days", F.explode(F.array(*[F.lit(int(d)) for d in every_days])))
        spacing = F.col("every_days")
        extra = ["every_days"]
    steps = F.sequence(F.lit(0), F.floor(F.datediff("max_date", "min_date") / spacing).cast("int"))
    grid = bounds.select(*keys, *extra, F.explode(steps).alias("_k"), "min_date", spacing.alias("_d"))
    grid = grid.select(
        *keys, *extra, F.date_add("min_date", (F.col("_k") * F.col("_d")).cast("int")).alias("trade_date")
    )
    have = factors.select(*keys, "trade_date").distinct()
    return grid.join(have, [*keys, "trade_date"], "left_semi")


def factors_on_dates(factors: DataFrame, dates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Factor rows on the given dates. The date table is bounded by the calendar."""
    on = [*present(keys, dates), "trade_date"]
    return factors.join(F.broadcast(dates.select(*on).distinct()), on, "left_semi")


def rebalance_scores(
    factors: DataFrame,
    dates: DataFrame,
    keys: Sequence[str] = (),
    factor_columns: Sequence[str] = DEFAULT_FACTORS,
) -> DataFrame:
    """z-scores per factor and date, their sum, and the rank of each stock.

    z = (x - mean) / sample deviation of the date's values; NULL with fewer than
    two values; 0 when all values are equal. composite_score sums the z-scores
    counting NULL as 0. rank 1 is the highest score; ties go to the lower
    ts_code. The per-date statistics are one small row per date, broadcast back.
    """
    rows = factors_on_dates(factors, dates, keys)
    by = [*keys, "trade_date"]
    stats = []
    for c in factor_columns:
        stats += [
            F.avg(c).alias(f"_mean_{c}"),
            F.stddev_samp(c).alias(f"_sd_{c}"),
            F.count(c).alias(f"_n_{c}"),
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
        ]
    per_date = rows.groupBy(*by).agg(*stats)
    scored = rows.join(F.broadcast(per_date), by)
    zs = []
    for c in factor_columns:
        z = (
            F.when(F.col(f"_n_{c}") < 2, F.lit(None).cast("double"))
            .when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.lit(0.0))
            .otherwise((F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}"))
        )
        zs.append(z.alias(f"z_{c}"))
    scored = scored.select(*keys, "ts_code", "trade_date", *zs)
    total = sum((F.coalesce(F.col(f"z_{c}"), F.lit(0.0)) for c in factor_columns), F.lit(0.0))
    scored = scored.withColumn("composite_score", total).where(F.col("composite_score").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col("composite_score").desc(), F.col("ts_code"))
    return scored.withColumn("rank", F.row_number().over(w))


def build_portfolio(scores: DataFrame, top_n: int = 5, keys: Sequence[str] = ()) -> DataFrame:
    """(ts_code, trade_date, weight): the `top_n` best ranks per date at 1 / top_n each.

    The weight stays 1 / top_n when a date has fewer candidates; the rest is cash.
    """
    return scores.where(F.col("rank") <= top_n).select(
        *keys, "ts_code", "trade_date", F.lit(1.0 / top_n).alias("weight")
    )


def build_portfolio_sizes(scores: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ()) -> DataFrame:
    """`build_portfolio` for several portfolio sizes at once, with a `top_n` column."""
    sized = scores.withColumn("top_n", F.explode(F.array(*[F.lit(int(n)) for n in sizes])))
    return sized.where(F.col("rank") <= F.col("top_n")).select(
        *keys, "top_n", "ts_code", "trade_date", (F.lit(1.0) / F.col("top_n")).alias("weight")
    )


def held_symbols(holdings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every symbol held at least once."""
    return holdings.select(*keys, "ts_code").distinct()


def _previous_rebalance(holdings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, trade_date, prev_date) for each holding date but the first.

    One row per rebalance date, so the window is bounded by the calendar.
    """
    dates = holdings.select(*keys, "trade_date").distinct()
    w = Window.partitionBy(*keys).orderBy("trade_date")
    return dates.withColumn("prev_date", F.lag("trade_date").over(w)).where(
        F.col("prev_date").isNotNull()
    )


def _consecutive(holdings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Holdings of each rebalance date beside those of the previous one (full outer, by symbol)."""
    steps = F.broadcast(_previous_rebalance(holdings, keys))
    now = holdings.select(*keys, "trade_date", "ts_code", F.col("weight").alias("w_now")).join(
        steps.select(*keys, "trade_date"), [*keys, "trade_date"], "left_semi"
    )
    before = holdings.select(
        *keys, F.col("trade_date").alias("prev_date"), "ts_code", F.col("weight").alias("w_before")
    ).join(steps, [*keys, "prev_date"])
    return now.join(before.drop("prev_date"), [*keys, "trade_date", "ts_code"], "full_outer")


def exited_positions(holdings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(trade_date, ts_code): symbols held at the previous rebalance and absent now."""
    steps = F.broadcast(_previous_rebalance(holdings, keys))
    before = holdings.select(*keys, F.col("trade_date").alias("prev_date"), "ts_code").join(
        steps, [*keys, "prev_date"]
    )
    now = holdings.select(*keys, "trade_date", "ts_code")
    return before.join(now, [*keys, "trade_date", "ts_code"], "left_anti").select(
        *keys, "trade_date", "ts_code"
    )


def holding_turnover(holdings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per rebalance but the first: symbols entered, exited and one-way weight turnover."""
    pairs = _consecutive(holdings, keys)
    return pairs.groupBy(*keys, "trade_date").agg(
        F.count(F.when(F.col("w_before").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("w_now").isNull(), 1)).alias("exited"),
        (
            F.sum(F.abs(F.coalesce("w_now", F.lit(0.0)) - F.coalesce("w_before", F.lit(0.0))))
            / F.lit(2.0)
        ).alias("turnover"),
    )


def latest_target_weights(targets: DataFrame, seq: str = "seq") -> DataFrame:
    """One weight per (ts_code, trade_date): that of the highest `seq` submission."""
    return targets.groupBy("ts_code", "trade_date").agg(F.max_by("weight", seq).alias("weight"))


def pick_overlap(a: DataFrame, b: DataFrame, dates_a: DataFrame, dates_b: DataFrame) -> DataFrame:
    """Per rebalance date of either selection: picks of each and the symbols both hold."""
    dates = dates_a.select("trade_date").union(dates_b.select("trade_date")).distinct()
    both = a.select("trade_date", "ts_code", F.lit(1).alias("_a")).join(
        b.select("trade_date", "ts_code", F.lit(1).alias("_b")), ["trade_date", "ts_code"], "full_outer"
    )
    counts = both.groupBy("trade_date").agg(
        F.count("_a").alias("picks_symbol"),
        F.count("_b").alias("picks_panel"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).alias("shared"),
    )
    return dates.join(counts, "trade_date", "left").select(
        "trade_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("picks_symbol", "picks_panel", "shared")],
    )
