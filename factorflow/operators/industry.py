"""Comparing stocks with their industry instead of the whole market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.functions import normalize_code
from factorflow.operators.asof import asof_join
from factorflow.operators.portfolio import DEFAULT_FACTORS, factors_on_dates, rebalance_scores


def with_industry(rows: DataFrame, industries: DataFrame) -> DataFrame:
    """Add industry_code: the classification in force on each row's trade_date.

    It holds from `valid_from` until the symbol's next one; later ones never count.
    Null before the first, and while the vendor had not classified the symbol. Of
    several with one `valid_from`, the larger code counts, any code before none.
    """
    dated = industries.groupBy(normalize_code("code").alias("ts_code"), F.col("valid_from").alias("trade_date")).agg(F.max("industry_code").alias("industry_code"))
    known = dated.select("ts_code", "trade_date", F.struct("industry_code").alias("class"))
    return asof_join(rows, known, ["ts_code"], "class", "_class").withColumn("industry_code", F.col("_class.industry_code")).drop("_class")


def sector_neutral_scores(
    factors: DataFrame, panel: DataFrame, dates: DataFrame, industries: DataFrame, factor_columns: Sequence[str] = DEFAULT_FACTORS
) -> DataFrame:
    """Each stock's factors standardised within its industry on every rebalance date.

    Columns: ts_code, trade_date, industry_code, z of each factor, composite_score and
    the industry's median pe_ttm and pb over the clean panel of that date. z-scores are
    null for fewer than two stocks and 0 when all are equal, as in `rebalance_scores`.
    A stock without an industry has null scores and medians, and a composite of 0.
    """
    keys = ["trade_date", "industry_code"]
    zs = [f"z_{c}" for c in factor_columns]
    rows = with_industry(factors_on_dates(factors, dates), industries)
    scored = rebalance_scores(rows.where("industry_code IS NOT NULL"), dates, ["industry_code"], factor_columns)
    scored = scored.select("ts_code", *keys, *zs, "composite_score")
    none = rows.where("industry_code IS NULL").select(
        "ts_code", *keys, *[F.lit(None).cast("double").alias(z) for z in zs], F.lit(0.0).alias("composite_score")
    )
    medians = with_industry(factors_on_dates(panel, dates).select("ts_code", "trade_date", "pe_ttm", "pb"), industries).groupBy(*keys).agg(
        F.median("pe_ttm").alias("median_pe_ttm"), F.median("pb").alias("median_pb")
    )
    return scored.unionByName(none).join(medians, keys, "left").select(
        "ts_code", "trade_date", "industry_code", *zs, "composite_score", "median_pe_ttm", "median_pb"
    )
