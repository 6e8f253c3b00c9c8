"""Value, momentum and low-volatility factors from the clean panel.

Look-backs count panel rows per symbol, not calendar days: a gap left by a
suspension or by the cleaning filters is spanned. All per-symbol windows share
one partitioning on the symbol, so the panel is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.wide_days import number_rows

FACTOR_COLUMNS = ("trade_date", "ts_code", "value", "momentum", "low_vol")


def _by_symbol(keys: Sequence[str]):
    return Window.partitionBy(*keys, "ts_code").orderBy("trade_date")


def with_returns(panel: DataFrame, keys: Sequence[str] = (), momentum_rows: int = 10) -> DataFrame:
    """Add value, momentum and ret, each per symbol in date order.

    value = 1 / pe_ttm, NULL when pe_ttm <= 0.
    momentum = ln(close / close `momentum_rows` rows earlier), NULL without
    such a row or when either close is not positive.
    ret = close / previous row's close - 1, NULL on the first row or a zero close.
    """
    w = _by_symbol(keys)
    back = F.lag("close", momentum_rows).over(w)
    prev = F.lag("close", 1).over(w)
    return panel.select(
        *panel.columns,
        F.when(F.col("pe_ttm") > 0, F.lit(1.0) / F.col("pe_ttm")).alias("value"),
        F.when((F.col("close") > 0) & (back > 0), F.log(F.col("close") / back)).alias("momentum"),
        (F.try_divide(F.col("close"), prev) - F.lit(1.0)).alias("ret"),
    )


def daily_returns(panel: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(ts_code, trade_date, ret): each row's return from the symbol's previous panel row."""
    prev = F.lag("close", 1).over(_by_symbol(keys))
    return panel.select(
        *keys, "ts_code", "trade_date", (F.try_divide(F.col("close"), prev) - F.lit(1.0)).alias("ret")
    )


def _low_vol(ret: str, w, rows: int):
    """Minus the sample deviation of `rows` returns, only when all of them are present."""
    return F.when(F.count(ret).over(w) == rows, -F.stddev_samp(ret).over(w))


def factor_panel(
    panel: DataFrame,
    keys: Sequence[str] = (),
    momentum_rows: int = 10,
    vol_rows: int = 10,
    vol_scope: str = "symbol",
    bucket_rows: int = 1 << 16,
) -> DataFrame:
    """Clean panel to (trade_date, ts_code, value, momentum, low_vol).

    vol_scope "symbol": low_vol over the symbol's current and previous
    `vol_rows - 1` returns. vol_scope "panel": the same window over the whole
    panel in (date, symbol) order, mixing symbols (the as-coded definition,
    kept for comparison); see `panel_low_vol`. Rows with any factor NULL are dropped,
    which removes each symbol's warm-up rows.
    """
    base = with_returns(panel, keys, momentum_rows)
    if vol_scope == "symbol":
        w = _by_symbol(keys).rowsBetween(-(vol_rows - 1), 0)
        scored = base.withColumn("low_vol", _low_vol("ret", w, vol_rows))
    elif vol_scope == "panel":
        scored = panel_low_vol(base, keys, vol_rows, bucket_rows)
    else:
        raise ValueError(f"vol_scope must be 'symbol' or 'panel', not {vol_scope!r}")
    return scored.dropna(subset=["value", "momentum", "low_vol"]).select(*keys, *FACTOR_COLUMNS)


def panel_low_vol(
    rows: DataFrame, keys: Sequence[str] = (), vol_rows: int = 10, bucket_rows: int = 1 << 16
) -> DataFrame:
    """low_vol over `vol_rows` consecutive rows of the whole panel in (date, symbol) order.

    Rows are numbered globally (see `number_rows`) and cut into buckets of
    `bucket_rows`; the last `vol_rows - 1` rows of each bucket are copied into
    the next one, so every frame lies inside one bucket. The window then runs
    per bucket in parallel, and the copies are dropped. The result does not
    depend on the bucket size.
    """
    if bucket_rows < vol_rows - 1:
        raise ValueError("bucket_rows must be at least vol_rows - 1")
    numbered = number_rows(rows, "trade_date", "ts_code", keys)
    pos = F.col("row_num") - 1
    bucket = F.floor(pos / bucket_rows).cast("bigint")
    spill = (pos % bucket_rows) >= (bucket_rows - (vol_rows - 1))
    shifted = numbered.withColumn(
        "_shift", F.explode(F.when(spill, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    ).withColumn("_bucket", bucket + F.col("_shift"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("row_num").rowsBetween(-(vol_rows - 1), 0)
    return (
        shifted.withColumn("low_vol", _low_vol("ret", w, vol_rows))
        .where(F.col("_shift") == 0)
        .drop("_shift", "_bucket", "row_num")
    )
