"""Trade dates landed as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_trade_date(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd` or `yyyyMMdd` naming a real calendar date; else NULL.

    The shape is checked first so that lenient inputs such as "2024-1-5" never
    parse; `try_to_date` then rejects impossible days such as 2024-02-30.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd")),
    )
