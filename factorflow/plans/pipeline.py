"""The selection pipeline over one folder of landed tables.

Each stage is built once per pipeline from the stages before it and kept for
the stages after it. With `commit_stages`, every stage table is committed to
the store's shared folder and read back: this cuts the lineage between stages
and lets a rerun resume from the first stage whose table is missing. Without
it, stages are persisted (memory, spilling to disk); a lost block is
recomputed from its short lineage, and `release` frees them once the report
built from them has been committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from factorflow.operators import cleaning, factors, ingest, performance, portfolio
from factorflow.settings import Settings
from factorflow.sources.landed import LandedTables
from factorflow.sources.store import StageStore

BAR_OUTPUT = ("ts_code", "trade_date", *ingest.BAR_COLUMNS)
# Small stages derived cheaply from committed ones: rebuilt where used instead
# of being written as tables of their own.
LIGHT_STAGES = ("rebalance_dates_", "period_returns_")
VALUATION_OUTPUT = ("ts_code", "trade_date", *ingest.RATIO_COLUMNS)


class Pipeline:
    """Lazily built stages of the selection workload.

    `keys` runs the selection per group: ("index_code",) selects within each
    index's own universe (all indexes of the membership table).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        store: StageStore | None = None,
        keys: Sequence[str] = (),
        commit_stages: bool = False,
    ):
        self.spark = spark
        self.landed = LandedTables(spark, folder)
        self.settings = settings
        self.store = store
        self.keys = tuple(keys)
        self.commit_stages = commit_stages and store is not None
        self._built: dict[str, DataFrame] = {}
        self._persisted: list[DataFrame] = []

    def with_settings(self, **changes) -> "Pipeline":
        """A pipeline with other parameters that shares this one's store and built stages."""
        other = Pipeline(
            self.spark, self.landed.folder, self.settings.with_(**changes), self.store, self.keys, self.commit_stages
        )
        other._built = self._built
        other._persisted = self._persisted
        return other

    def _stage(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        if name not in self._built:
            if self.commit_stages and name.startswith(LIGHT_STAGES):
                self._built[name] = build()
            elif self.commit_stages:
                self._built[name] = self.store.stage(name, build, partition_by)
            else:
                df = build().persist(StorageLevel.MEMORY_AND_DISK)
                self._persisted.append(df)
                self._built[name] = df
        return self._built[name]

    def commit(self, name: str, df: DataFrame) -> DataFrame:
        """Commit a report built from the stages as table `name`, then release persisted stages.

        A report that is itself a committed stage table is returned as it is.
        """
        if self.commit_stages and any(df is built for built in self._built.values()):
            return df
        out = self.store.stage(name, lambda: df)
        self.release()
        return out

    def release(self) -> None:
        """Free persisted stages; later use of them recomputes from the landed tables."""
        if not self._persisted:
            return
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
        self._built.clear()

    # ---- ingest -------------------------------------------------------------
    @property
    def members(self) -> DataFrame:
        """(index_code, code, name, position) of the indexes this pipeline selects from."""
        codes = None if self.keys else [self.settings.index_code]
        return self._stage(
            f"members_{'all' if codes is None else codes[0]}",
            lambda: ingest.index_members(self.landed.index_constituents, codes),
        )

    @property
    def universe(self) -> DataFrame:
        """(code, name, position) of the benchmark index."""
        return self._stage(
            f"universe_{self.settings.index_code}",
            lambda: ingest.ingest_universe(self.landed.index_constituents, self.settings.index_code),
        )

    @property
    def _codes(self) -> DataFrame:
        """The member codes the bars and ratios are loaded for."""
        return self.members if self.keys else self.universe

    @property
    def bad_extracts(self) -> DataFrame:
        """Bar extracts that hold an unparsable date."""
        return self._stage("bad_extracts", lambda: ingest.bad_bar_extracts(self.landed.stock_daily))

    @property
    def bars(self) -> DataFrame:
        """Daily bars of the members, latest delivery per key, with delivery columns."""
        s = self.settings
        return self._stage(
            f"bars_{'all' if self.keys else s.index_code}",
            lambda: ingest.ingest_daily_bars(
                self.landed.stock_daily, self._codes, s.start, s.end, keep_delivery=True, bad_extracts=self.bad_extracts
            ),
        )

    @property
    def valuation(self) -> DataFrame:
        s = self.settings
        return self._stage(
            f"valuation_{'all' if self.keys else s.index_code}",
            lambda: ingest.ingest_valuation(
                self.landed.valuation, self._codes, s.start, s.end, keep_delivery=True
            ),
        )

    @property
    def index_bars(self) -> DataFrame:
        """Benchmark bars; with ("index_code",) keys, every index's own bars keyed by index_code."""
        s = self.settings
        if self.keys == ("index_code",):
            return self._stage(
                "index_bars_all",
                lambda: ingest.ingest_all_index_bars(self.landed.index_daily, s.start, s.end),
            )
        return self._stage(
            f"index_bars_{s.index_code}",
            lambda: ingest.ingest_index_bars(self.landed.index_daily, s.index_symbol, s.start, s.end),
        )

    @property
    def status(self) -> DataFrame:
        return self._stage(
            f"ingest_status_{self.settings.index_code}",
            lambda: ingest.ingest_status(
                self.landed.stock_daily, self.landed.valuation, self.universe, self.bars
            ),
        )

    # ---- panel and factors --------------------------------------------------
    @property
    def complete_bars(self) -> DataFrame:
        """Bars with their ratios, before missing ratios are filled."""
        return self._stage(
            f"complete_bars_{'all' if self.keys else self.settings.index_code}",
            lambda: cleaning.complete_bars(
                self.bars, self.valuation, self.members if self.keys else None, self.keys
            ),
        )

    @property
    def clean(self) -> DataFrame:
        return self._stage(
            f"clean_panel_{'all' if self.keys else self.settings.index_code}",
            lambda: cleaning.fill_and_bound(self.complete_bars, self.keys),
        )

    @property
    def factors(self) -> DataFrame:
        s = self.settings
        return self._stage(
            f"factors_{'all' if self.keys else s.index_code}_{s.vol_scope}",
            lambda: factors.factor_panel(
                self.clean, self.keys, s.momentum_rows, s.vol_rows, s.vol_scope
            ),
        )

    # ---- selection ----------------------------------------------------------
    def _sel(self) -> str:
        s = self.settings
        return f"{'all' if self.keys else s.index_code}_{s.vol_scope}_{s.every_days}_{s.top_n}"

    @property
    def rebalance_dates(self) -> DataFrame:
        s = self.settings
        return self._stage(
            f"rebalance_dates_{self._sel()}",
            lambda: portfolio.rebalance_dates(self.factors, s.every_days, self.keys),
        )

    def _ranked(self) -> DataFrame:
        return portfolio.rebalance_scores(
            self.factors, self.rebalance_dates, self.keys, self.settings.factor_columns
        )

    @property
    def scores(self) -> DataFrame:
        return self._stage(f"scores_{self._sel()}", self._ranked)

    @property
    def holdings(self) -> DataFrame:
        """Taken from the scores if they are built, else ranked only as far as the best of each date."""
        scores = self._built.get(f"scores_{self._sel()}")
        return self._stage(
            f"holdings_{self._sel()}",
            lambda: portfolio.build_portfolio(self._ranked() if scores is None else scores, self.settings.top_n, self.keys),
        )

    # ---- valuation ----------------------------------------------------------
    @property
    def held_bars(self) -> DataFrame:
        return self._stage(
            f"held_bars_{self._sel()}",
            lambda: performance.held_bars(self.clean, self.holdings, self.keys),
        )

    @property
    def calendar(self) -> DataFrame:
        return self._stage(
            f"calendar_{self._sel()}",
            lambda: performance.valuation_calendar(self.held_bars, self.index_bars, self.keys),
        )

    @property
    def periods(self) -> DataFrame:
        return self._stage(
            f"periods_{self._sel()}",
            lambda: performance.holding_periods(self.holdings, self.calendar, self.keys),
        )

    @property
    def priced_targets(self) -> DataFrame:
        return self._stage(
            f"priced_targets_{self._sel()}",
            lambda: performance.priced_targets(self.holdings, self.periods, self.held_bars, self.keys),
        )

    @property
    def period_returns(self) -> DataFrame:
        return self._stage(
            f"period_returns_{self._sel()}",
            lambda: performance.period_returns(
                self.periods, self.priced_targets, self.settings.initial_cash, self.keys
            ),
        )

    @property
    def daily(self) -> DataFrame:
        """The daily comparison table."""
        return self._stage(
            f"daily_{self._sel()}",
            lambda: performance.evaluate_portfolio(
                self.calendar,
                self.periods,
                self.period_returns,
                self.priced_targets,
                self.held_bars,
                self.index_bars,
                self.settings.initial_cash,
                self.keys,
            ),
        )

    @property
    def summary(self) -> DataFrame:
        return self._stage(
            f"summary_{self._sel()}", lambda: performance.performance_summary(self.daily, self.keys)
        )
