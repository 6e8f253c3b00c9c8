"""A stored factor table that grows month by month.

Beside the factors, the last rows of every symbol are stored after each month. They are
all that the next month's look-backs need, so a month is added from its own panel rows
and those, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.factors import FACTOR_COLUMNS, factor_panel
from factorflow.operators.merge import MONTH, with_month
from factorflow.sources.store import StageStore
from factorflow.sources.versions import VersionedTable


def append_factors(store: StageStore, name: str, panel: DataFrame, momentum_rows: int = 10, vol_rows: int = 10) -> None:
    """Add the factors of clean-panel rows of one or more whole months to the table `name`.

    Months are added in order. Adding a month again replaces it; months after it must
    then be added again too. A stop in between is mended by adding the month again.
    """
    first, last = panel.agg(*[F.date_format(f("trade_date"), "yyyy-MM") for f in (F.min, F.max)]).first()
    if first is None:
        return
    rows = panel.select("ts_code", "trade_date", "close", "pe_ttm")
    recent = VersionedTable(store, f"{name}_recent_rows")
    earlier = [month for month in recent.partitions() if month < first]
    if earlier:
        carried = recent.read([max(earlier)]).select("ts_code", "trade_date", "close", F.lit(None).cast("double").alias("pe_ttm"))
        rows = carried.unionByName(rows)
    # Carried rows have no ratio and so yield no factors of their own.
    added = factor_panel(rows, (), momentum_rows, vol_rows).select(*FACTOR_COLUMNS)
    VersionedTable(store, name).replace(with_month(added), MONTH)

    latest_first = Window.partitionBy("ts_code").orderBy(F.desc("trade_date"))
    kept = rows.withColumn("_back", F.row_number().over(latest_first)).where(F.col("_back") <= max(momentum_rows, vol_rows))
    recent.replace(kept.select("ts_code", "trade_date", "close", F.lit(last).alias(MONTH)), MONTH)
