"""factorflow: equity factor research on Spark.

Landed vendor extracts (daily bars, valuation ratios, index members and index
bars) are cleaned into a symbol-by-day panel; value, momentum and low-volatility
factors are computed per symbol; stocks are ranked on every rebalance date into
equal-weight portfolios; the portfolio is valued against a benchmark index.

Every step is a DataFrame -> DataFrame function built from Spark's joins,
windows and aggregates, so the same code runs on a laptop and on a cluster.
"""

from factorflow.settings import Settings

__version__ = "0.3.0"

__all__ = ["Settings", "__version__"]
