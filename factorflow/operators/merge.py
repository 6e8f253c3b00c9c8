"""Merging newly landed deliveries into stored tables.

A batch is stored beside the rows that are there already, and readers keep the preferred
row of each key, so a merge costs the batch and not the table. Applying a batch again
changes nothing, and so does the way in which landed files are dealt out to batches.

Readers of ratios see the latest delivery of each key. For bars that is not enough: an
extract that holds an unparsable date is left out whole, and this may show only in a later
batch, after its rows have replaced good ones. The bar table therefore keeps the rows of
every delivery of a bar, beside a list of bad extracts; `current_bars` picks from them.

Readers pick in any case, so a batch is stored as it landed: picking from it first would
send and sort all its rows once more, to save only what it holds twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.operators import ingest
from factorflow.operators.grouping import keep_latest
from factorflow.sources.store import StageStore
from factorflow.sources.versions import VersionedTable

MONTH = "trade_month"
BAR = ("ts_code", "trade_date")


def with_month(df: DataFrame, date: str = "trade_date") -> DataFrame:
    """Add the partition column `trade_month` (yyyy-MM) of `date`."""
    return df.withColumn(MONTH, F.date_format(date, "yyyy-MM"))


def upsert(
    table: VersionedTable,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("fetched_at", "extract_id"),
    partition: str | None = MONTH,
) -> None:
    """Merge `batch` into `table`, one row per `key`: the largest in `order`.

    Creates the table when it does not exist.
    """
    table.merge(batch, key, order, partition)


def _members_in_window(rows: DataFrame, universe: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of universe members inside the window, by month; the codes, few beside the rows, go to every task."""
    rows = rows.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    return with_month(rows.join(F.broadcast(ingest.universe_codes(universe)), "ts_code", "left_semi"))


def upsert_ratios(store: StageStore, name: str, rows: DataFrame, universe: DataFrame, start: dt.date, end: dt.date) -> None:
    """Merge landed ratio rows into the stored table `name`, under the rules of the valuation load."""
    kept = _members_in_window(ingest.landed_valuation(rows), universe, start, end)
    upsert(VersionedTable(store, name), kept, BAR, ingest.RATIO_PRECEDENCE)


def upsert_bars(store: StageStore, name: str, rows: DataFrame, universe: DataFrame, start: dt.date, end: dt.date) -> None:
    """Merge landed bar rows into the stored table `name`, under the rules of the bar load."""
    upsert(VersionedTable(store, f"{name}_bad_extracts"), ingest.bad_bar_extracts(rows), ["extract_id"], ["extract_id"], None)
    kept = _members_in_window(ingest.landed_bars(rows), universe, start, end)
    upsert(VersionedTable(store, name), kept, [*BAR, "extract_id"], ingest.BAR_PRECEDENCE)


def current_bars(store: StageStore, name: str) -> DataFrame:
    """The preferred delivery of each stored bar, extracts with an unparsable date left out."""
    good = VersionedTable(store, name).deliveries().join(VersionedTable(store, f"{name}_bad_extracts").read(), "extract_id", "left_anti")
    return keep_latest(good, BAR, ingest.BAR_PRECEDENCE)
