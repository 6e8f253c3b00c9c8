"""Helpers for operators that run per group of key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def present(keys: Sequence[str], df: DataFrame) -> list[str]:
    """The grouping keys that `df` carries."""
    return [k for k in keys if k in df.columns]


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("fetched_at", "extract_id"),
) -> DataFrame:
    """One row per `key`: the row that is largest in `order`, compared in turn.

    A row_number filter: Spark plans it with a per-partition group limit before
    the shuffle, so repeated deliveries of one key are cut down map-side.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def group_window(keys: Sequence[str]) -> WindowSpec:
    """A window over each whole group; over the whole table when `keys` is empty.

    Used only on tables with one row per date or per period, whose size is
    bounded by the calendar, never by the number of symbols.
    """
    return Window.partitionBy(*keys) if keys else Window.partitionBy()
