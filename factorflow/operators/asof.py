"""As-of join: each probe gets the latest series value at or before its date.

Spark has no as-of join. Probes and series rows are unioned, ordered by date
within each key, and a running `last(value, ignorenulls)` carries the latest
series value forward onto the probes. One shuffle on the key, linear in the
rows, with no pairing of probes and series rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    probes: DataFrame,
    series: DataFrame,
    by: Sequence[str],
    value: str,
    out: str,
    date: str = "trade_date",
    inclusive: bool = True,
) -> DataFrame:
    """Add column `out` to `probes`: the series' latest non-NULL `value` by `by`.

    inclusive=True takes series rows dated on or before the probe's `date`;
    False only those strictly before. NULL when there is none.
    """
    series_first = 0 if inclusive else 1
    p = probes.withColumn("_probe", F.lit(True)).withColumn("_tie", F.lit(1 - series_first))
    s = series.select(*by, date, F.col(value).alias("_v")).withColumn("_probe", F.lit(False)).withColumn(
        "_tie", F.lit(series_first)
    )
    both = p.unionByName(s, allowMissingColumns=True)
    w = (
        Window.partitionBy(*by)
        .orderBy(date, "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.withColumn(out, F.last("_v", ignorenulls=True).over(w))
        .where(F.col("_probe"))
        .drop("_probe", "_tie", "_v")
    )
