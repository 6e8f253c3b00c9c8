"""Default parameters of the selection workload."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the stages.

    index_code: benchmark index whose latest members form the universe.
    start, end: analysis window, both ends included.
    top_n: stocks held per rebalance, each weighted 1 / top_n.
    every_days: calendar-day spacing of the rebalance grid.
    initial_cash: starting capital of the valuation.
    momentum_rows, vol_rows: look-back of momentum and volatility, in panel rows.
    vol_scope: "symbol" computes volatility per symbol; "panel" runs the window
        over the whole panel in date, symbol order, mixing symbols (the
        as-coded definition, kept for comparison).
    """

    index_code: str = "000300"
    start: dt.date = dt.date(2023, 5, 4)
    end: dt.date = dt.date(2024, 4, 30)
    top_n: int = 5
    every_days: int = 3
    initial_cash: float = 10_000_000.0
    momentum_rows: int = 10
    vol_rows: int = 10
    vol_scope: str = "symbol"
    factor_columns: tuple[str, ...] = ("value", "momentum", "low_vol")

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @property
    def index_symbol(self) -> str:
        """Symbol of the benchmark in the index bar feed."""
        return "sh" + self.index_code
