"""Symbol codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from codes: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def normalize_code(code: Column | str) -> Column:
    """Six-character symbol text.

    Trims white space, then left-pads an all-digit code shorter than six with
    zeros, so "7359" and " 007359" both become "007359". Longer or non-digit
    codes are kept as trimmed (lpad would truncate them). The digit test runs
    only for short codes, so the common six-digit code costs one trim.
    """
    t = F.btrim(F.col(code) if isinstance(code, str) else code, F.lit(WHITE_SPACE))
    return F.when((F.length(t) < 6) & t.rlike(r"^[0-9]+$"), F.lpad(t, 6, "0")).otherwise(t)
