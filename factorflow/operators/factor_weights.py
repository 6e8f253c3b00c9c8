"""Learning how much each factor should count from what it earned before.

For every rebalance date, a ridge regression of past returns on past z-scores. Its
sums of products add up over dates, so one running sum per date replaces a fit over all
earlier rows, and the stocks themselves are aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.operators.horizon import returns_to_next_date
from factorflow.operators.portfolio import DEFAULT_FACTORS


def _determinant(m: list[list[Column]]) -> Column:
    if len(m) == 1:
        return m[0][0]
    minor = lambda k: [row[:k] + row[k + 1 :] for row in m[1:]]
    return sum((m[0][k] * _determinant(minor(k)) * (-1) ** k for k in range(len(m))), F.lit(0.0))


def learn_factor_weights(
    scores: DataFrame, panel: DataFrame, top_n: int = 5, penalty: float = 1.0, factor_columns: Sequence[str] = DEFAULT_FACTORS
) -> DataFrame:
    """(trade_date, pairs, w of each factor, picks) for every rebalance date of `scores`.

    The weights minimise the squared error of the returns to the next rebalance date,
    with a free constant, plus `penalty` times their own squares, over all earlier
    dates; without any they are 1. `picks` are the `top_n` stocks with the highest
    weighted sum of z-scores, equal ones by the lower code, in ascending order. Null
    z-scores count as 0. Raises ValueError if `scores` has no row: then no rebalance
    date, or no factor row on one, is left to learn from.
    """
    if scores.isEmpty():
        raise ValueError("no rebalance date has a factor row: check the date window, the universe and the landed tables")
    z = [f"z_{c}" for c in factor_columns]
    rows = scores.select("ts_code", "trade_date", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in z])
    dates = scores.select("trade_date").distinct()
    past = returns_to_next_date(rows, panel, dates).where("ret IS NOT NULL")
    columns = [*z, "ret"]
    pairs = list(combinations_with_replacement(columns, 2))
    sums = past.groupBy("trade_date").agg(
        F.count("*").alias("pairs"), *[F.sum(c).alias(f"sum_{c}") for c in columns], *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]
    )
    before = Window.partitionBy().orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    running = dates.join(sums, "trade_date", "left").select(
        "trade_date", *[F.coalesce(F.sum(f"`{c}`").over(before), F.lit(0)).alias(c) for c in sums.columns if c != "trade_date"]
    )
    centred = lambda a, b: F.col(f"`{a}*{b}`") - F.try_divide(F.col(f"sum_{a}") * F.col(f"sum_{b}"), F.col("pairs"))
    matrix = [[centred(*sorted((a, b), key=columns.index)) + (penalty if a == b else 0.0) for b in z] for a in z]
    right = [centred(a, "ret") for a in z]
    whole = _determinant(matrix)
    solved = [_determinant([row[:k] + [right[i]] + row[k + 1 :] for i, row in enumerate(matrix)]) / whole for k in range(len(z))]
    weights = running.select(
        "trade_date", "pairs", *[F.when(F.col("pairs") == 0, 1.0).otherwise(w).alias(f"w_{c}") for w, c in zip(solved, factor_columns)]
    )
    total = sum((F.col(f"w_{c}") * F.col(f"z_{c}") for c in factor_columns), F.lit(0.0))
    best = Window.partitionBy("trade_date").orderBy(F.desc("_score"), "ts_code")
    picked = rows.join(F.broadcast(weights), "trade_date").withColumn("_score", total).withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= top_n)
    picks = picked.groupBy("trade_date").agg(F.sort_array(F.collect_list("ts_code")).alias("picks"))
    return weights.join(picks, "trade_date").select("trade_date", F.col("pairs").cast("long").alias("pairs"), *[f"w_{c}" for c in factor_columns], "picks")
