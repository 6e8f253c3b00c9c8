"""Order within a day whose rows are too many for one task.

For positions, the values that rows are ordered by are cut into slices at a few cut
points. Counting rows per day and slice tells how many lie before each slice, so that each
slice is numbered by itself. The cut points are values of the data picked by their hash:
they spread like the data, and they are the same in every run. For medians, a sketch tells
between which two values the middle lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 32


def slice_of(df: DataFrame, column: str, slices: int = SLICES) -> Column:
    """The slice, from 0, that a row's value of `column` lies in; slices follow the order of the values. NULL: 0."""
    picked = df.where(F.col(column).isNotNull()).select(F.col(column).alias("cut")).distinct()
    picked = picked.orderBy(F.xxhash64("cut"), "cut").limit(slices - 1)
    cuts = picked.agg(F.collect_list("cut")).scalar()
    place = F.array_position(F.sort_array(F.array_append(cuts, F.col(column))), F.col(column))
    return F.coalesce(place - 1, F.lit(0))


def number_rows(
    df: DataFrame, date: str, order: str, keys: Sequence[str] = (), name: str = "row_num", slices: int = SLICES
) -> DataFrame:
    """Add `name`: each row's position from 1 in (date, order) order, per group of `keys`.

    What is gathered and broadcast is one row per date and slice.
    """
    sliced = df.withColumn("_slice", slice_of(df, order, slices))
    by = [*keys, date, "_slice"]
    before = Window.partitionBy(*keys).orderBy(date, "_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*by, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(*by).orderBy(order))
    return (
        sliced.join(F.broadcast(offsets), by)
        .withColumn(name, (F.col("_offset") + within).cast("bigint"))
        .drop("_offset", "_slice")
    )


def medians(df: DataFrame, columns: Sequence[str], by: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """(by, columns): the exact median of each column's non-NULL values per group; NULL without any.

    A sketch of each group yields two values that the median surely lies between, 4 /
    accuracy of the rows apart. Values below them are only counted, and equal values are
    counted as one before the shuffle, so that just the few between them are put in order.
    """
    margin = 2 / accuracy
    near = [F.percentile_approx(F.col(c).cast("double"), [0.5 - margin, 0.5 + margin], accuracy).alias(f"_near_{c}") for c in columns]
    bounds = df.groupBy(*by).agg(*near, *[F.count(c).alias(f"_n_{c}") for c in columns])
    parts = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE), `_near_{c}`, `_n_{c}`" for c in columns)
    values = df.select(*by, *columns).join(F.broadcast(bounds), [*by])
    values = values.select(*by, F.expr(f"stack({len(columns)}, {parts}) AS (_column, _value, _near, _all)")).where("_value <= _near[1]")
    counted = values.groupBy(*by, "_column", "_all", F.expr("CASE WHEN _value >= _near[0] THEN _value END").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))

    running = Window.partitionBy(*by, "_column").orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumn("_last", F.sum("_n").over(running))

    def value_at(column: str, place: str) -> Column:
        return F.max(F.expr(f"CASE WHEN _column = '{column}' AND {place} > _last - _n AND {place} <= _last THEN _value END"))

    return placed.groupBy(*by).agg(
        *[(value_at(c, "(_all + 1) DIV 2") * 0.5 + value_at(c, "(_all DIV 2 + 1)") * 0.5).alias(c) for c in columns]
    )
