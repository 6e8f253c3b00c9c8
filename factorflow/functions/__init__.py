"""Column expressions shared by the operators."""

from factorflow.functions.codes import normalize_code
from factorflow.functions.dates import parse_trade_date

__all__ = ["normalize_code", "parse_trade_date"]
