"""Loading landed vendor extracts into clean-keyed tables.

The downloader lands every request as it arrives: extracts overlap, a stopped
run is restarted, failed symbols are retried weeks later and older extracts
wrote codes without leading zeros. These operators normalise codes, parse dates,
restrict to the universe and the window, and keep the latest delivery of each
key (latest `fetched_at`, then the larger `extract_id`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions import normalize_code, parse_trade_date
from factorflow.operators.grouping import keep_latest

# Vendor measures of a daily bar, in landed order; they pass through unchanged.
BAR_COLUMNS = (
    "open", "close", "high", "low", "volume", "amount",
    "amplitude", "pct_change", "change", "turnover",
)
# Valuation ratios of the indicator feed; they pass through unchanged.
RATIO_COLUMNS = ("pe", "pe_ttm", "pb", "ps_ttm", "dv_ttm", "total_mv")
# Delivery columns kept in stored tables so that later batches can be merged.
DELIVERY_COLUMNS = ("fetched_at", "extract_id")
# Which delivery of a bar wins: the latest fetched_at, then the larger
# extract_id. One response can hold two different rows for one symbol and
# date; the remaining columns then decide, larger first and NULL last, so the
# pick never depends on the order rows arrive in.
BAR_PRECEDENCE = (
    "fetched_at", "extract_id", "volume", "amount", "close", "open",
    "high", "low", "turnover", "amplitude", "pct_change", "change",
)
# The same rule for valuation ratios.
RATIO_PRECEDENCE = ("fetched_at", "extract_id", "pe_ttm", "pb", "pe", "ps_ttm", "dv_ttm", "total_mv")


def index_members(constituents: DataFrame, index_codes: Sequence[str] | None = None) -> DataFrame:
    """Members of each index on its latest snapshot: (index_code, code, name, position).

    One row per normalized code and index; when a code has several rows (exact
    repeats, or padded and unpadded spellings) the lowest position wins. The
    membership table is small (one row per member and snapshot).
    """
    c = constituents
    if index_codes is not None:
        c = c.where(F.col("index_code").isin(list(index_codes)))
    latest = F.max("snapshot_date").over(Window.partitionBy("index_code"))
    current = c.withColumn("_latest", latest).where(F.col("snapshot_date") == F.col("_latest"))
    best = current.groupBy("index_code", normalize_code("code").alias("code")).agg(
        F.min(F.struct("position", "name")).alias("_m")
    )
    return best.select("index_code", "code", "_m.name", "_m.position")


def ingest_universe(constituents: DataFrame, index_code: str = "000300") -> DataFrame:
    """Members of `index_code` on its latest snapshot: (code, name, position)."""
    return index_members(constituents, [index_code]).drop("index_code")


def limit_universe(universe: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` members in vendor order (lowest positions)."""
    return universe.orderBy("position").limit(n)


def landed_bars(stock_daily: DataFrame) -> DataFrame:
    """Landed bar rows with a normalized `ts_code` and parsed `trade_date` (NULL if unparsable)."""
    return stock_daily.select(
        normalize_code("code").alias("ts_code"),
        parse_trade_date("date").alias("trade_date"),
        *BAR_COLUMNS,
        *DELIVERY_COLUMNS,
    )


def bad_bar_extracts(stock_daily: DataFrame) -> DataFrame:
    """Distinct `extract_id` of extracts holding at least one unparsable date.

    Only the few failing rows reach the shuffle; adaptive execution broadcasts
    the result when it is small.
    """
    return (
        stock_daily.where(parse_trade_date("date").isNull()).select("extract_id").distinct()
    )


def universe_codes(universe: DataFrame) -> DataFrame:
    """Distinct member codes, as `ts_code`."""
    return universe.select(F.col("code").alias("ts_code")).distinct()


def _of_members(rows: DataFrame, universe: DataFrame | None) -> DataFrame:
    """Rows of universe members; all rows without a universe."""
    return rows if universe is None else rows.join(universe_codes(universe), "ts_code", "left_semi")


def ingest_daily_bars(
    stock_daily: DataFrame,
    universe: DataFrame | None,
    start: dt.date,
    end: dt.date,
    keep_delivery: bool = False,
    bad_extracts: DataFrame | None = None,
) -> DataFrame:
    """One bar per (ts_code, trade_date) for universe members (None: every symbol) inside the window.

    Whole extracts holding an unparsable date are left out; of the remaining
    deliveries of a bar, the latest wins. With `keep_delivery` the result keeps
    `fetched_at` and `extract_id` for later merges. Give `bad_extracts` as a stored
    table where there is one: its known size then spares a shuffle of all rows.
    """
    bad = bad_bar_extracts(stock_daily) if bad_extracts is None else bad_extracts
    rows = (
        landed_bars(stock_daily)
        .where(F.col("trade_date").between(F.lit(start), F.lit(end)))
        .join(bad, "extract_id", "left_anti")
    )
    rows = _of_members(rows, universe)
    out = keep_latest(rows, ["ts_code", "trade_date"], BAR_PRECEDENCE)
    cols = ["ts_code", "trade_date", *BAR_COLUMNS]
    return out.select(*cols, *DELIVERY_COLUMNS) if keep_delivery else out.select(*cols)


def landed_valuation(valuation: DataFrame) -> DataFrame:
    """Valuation rows with normalized `ts_code`."""
    return valuation.select(
        normalize_code("ts_code").alias("ts_code"), "trade_date", *RATIO_COLUMNS, *DELIVERY_COLUMNS
    )


def ingest_valuation(
    valuation: DataFrame,
    universe: DataFrame | None,
    start: dt.date,
    end: dt.date,
    keep_delivery: bool = False,
) -> DataFrame:
    """One ratio row per (ts_code, trade_date) for members (None: every symbol) inside the window, latest delivery first.

    Ratios pass through unchanged: negative, extreme and missing values included.
    """
    rows = _of_members(landed_valuation(valuation).where(F.col("trade_date").between(F.lit(start), F.lit(end))), universe)
    out = keep_latest(rows, ["ts_code", "trade_date"], RATIO_PRECEDENCE)
    cols = ["ts_code", "trade_date", *RATIO_COLUMNS]
    return out.select(*cols, *DELIVERY_COLUMNS) if keep_delivery else out.select(*cols)


def ingest_index_bars(
    index_daily: DataFrame, symbol: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Daily bars of one index inside the window, one row per `trade_date`."""
    rows = index_daily.where(
        (F.col("symbol") == symbol) & F.col("date").between(F.lit(start), F.lit(end))
    ).withColumnRenamed("date", "trade_date")
    return keep_latest(rows, ["trade_date"], ("fetched_at", "extract_id", "close", "volume")).select(
        "trade_date", "open", "high", "low", "close", "volume"
    )


def ingest_all_index_bars(index_daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily bars of every index inside the window, keyed by index_code (the symbol without its
    exchange prefix), one row per index and date."""
    rows = index_daily.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        F.regexp_replace("symbol", r"^[a-z]+", "").alias("index_code"),
        F.col("date").alias("trade_date"),
        "open", "high", "low", "close", "volume", "fetched_at", "extract_id",
    )
    return keep_latest(rows, ["index_code", "trade_date"], ("fetched_at", "extract_id", "close", "volume")).select(
        "index_code", "trade_date", "open", "high", "low", "close", "volume"
    )


def ingest_status(
    stock_daily: DataFrame, valuation: DataFrame, universe: DataFrame, bars: DataFrame
) -> DataFrame:
    """Per universe member: bars_status, valuation_status and bar_days.

    bars_status is 'missing' without any landed bar row, 'malformed' when one of
    them holds an unparsable date, else 'ok'; valuation_status is 'missing' or
    'ok'; bar_days counts the member's rows in the ingested bar table. All three
    inputs are reduced by partial aggregation before the joins.
    """
    landed = stock_daily.groupBy(normalize_code("code").alias("ts_code")).agg(
        F.count(F.lit(1)).alias("_bar_rows"),
        F.max(parse_trade_date("date").isNull().cast("int")).alias("_bad"),
    )
    ratios = valuation.groupBy(normalize_code("ts_code").alias("ts_code")).agg(
        F.count(F.lit(1)).alias("_val_rows")
    )
    days = bars.groupBy("ts_code").agg(F.count(F.lit(1)).alias("bar_days"))
    members = universe_codes(universe)
    out = (
        members.join(landed, "ts_code", "left")
        .join(ratios, "ts_code", "left")
        .join(days, "ts_code", "left")
    )
    return out.select(
        "ts_code",
        F.when(F.col("_bar_rows").isNull(), "missing")
        .when(F.col("_bad") == 1, "malformed")
        .otherwise("ok")
        .alias("bars_status"),
        F.when(F.col("_val_rows").isNull(), "missing").otherwise("ok").alias("valuation_status"),
        F.coalesce(F.col("bar_days"), F.lit(0)).cast("bigint").alias("bar_days"),
    )


def validate_daily_bars(
    stock_daily: DataFrame, universe: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Landed bar rows the bar load leaves out, each with the first reason.

    Reasons in order: 'bad_date', 'bad_extract' (another row of its extract has
    an unparsable date), 'out_of_window', 'not_member'. Exact repeats are kept;
    rows superseded by a later delivery are not failures.
    """
    members = universe_codes(universe).withColumn("_member", F.lit(True))
    bad = bad_bar_extracts(stock_daily).withColumn("_bad_extract", F.lit(True))
    rows = (
        stock_daily.select(
            "extract_id", "code", "date", "fetched_at",
            parse_trade_date("date").alias("_d"), normalize_code("code").alias("ts_code"),
        )
        .join(bad, "extract_id", "left")
        .join(members, "ts_code", "left")
    )
    reason = (
        F.when(F.col("_d").isNull(), "bad_date")
        .when(F.col("_bad_extract"), "bad_extract")
        .when(~F.col("_d").between(F.lit(start), F.lit(end)), "out_of_window")
        .when(F.col("_member").isNull(), "not_member")
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("extract_id", "code", "date", "fetched_at", "reason")
    )


def validate_valuation(
    valuation: DataFrame, universe: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Landed valuation rows the valuation load does not keep, each with the first reason.

    Reasons in order: 'not_member', 'out_of_window', 'superseded' (a later
    delivery of the same code and date exists, or the row is a second copy).
    """
    members = universe_codes(universe).withColumn("_member", F.lit(True))
    w = Window.partitionBy("ts_code", "trade_date").orderBy(
        *[F.col(c).desc() for c in RATIO_PRECEDENCE]
    )
    rows = (
        valuation.select(
            "extract_id", normalize_code("ts_code").alias("ts_code"), "trade_date", "fetched_at",
            *RATIO_COLUMNS,
        )
        .join(members, "ts_code", "left")
        .withColumn("_rank", F.row_number().over(w))
    )
    reason = (
        F.when(F.col("_member").isNull(), "not_member")
        .when(~F.col("trade_date").between(F.lit(start), F.lit(end)), "out_of_window")
        .when(F.col("_rank") > 1, "superseded")
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("extract_id", "ts_code", "trade_date", "fetched_at", "reason")
    )


def _landed_counts(table: DataFrame, name: str) -> DataFrame:
    """Rows per extract_id of one landed table: all rows and distinct rows.

    One shuffle: identical rows are collapsed with their multiplicity (combined
    map-side), then summed per extract.
    """
    copies = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("extract_id")
        .agg(
            F.sum("_copies").alias("landed_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .withColumn("_table", F.lit(name))
    )


# Landed table that holds the rows of each fetch-log feed.
FEED_TABLE = {
    "daily_bars": "stock_daily",
    "live_bars": "stock_daily",
    "indicators": "valuation",
    "index_bars": "index_daily",
}


def fetch_log_reconcile(
    fetch_log: DataFrame, stock_daily: DataFrame, valuation: DataFrame, index_daily: DataFrame
) -> DataFrame:
    """Per download request: reported row count against rows landed under its extract id."""
    counts = (
        _landed_counts(stock_daily, "stock_daily")
        .unionByName(_landed_counts(valuation, "valuation"))
        .unionByName(_landed_counts(index_daily, "index_daily"))
    )
    table = F.create_map(*[x for kv in FEED_TABLE.items() for x in map(F.lit, kv)])
    log = fetch_log.withColumn("_table", table[F.col("feed")])
    out = log.join(counts, ["extract_id", "_table"], "left")
    return out.select(
        "extract_id",
        "feed",
        F.coalesce(F.col("status"), F.lit("unfinished")).alias("status"),
        F.col("row_count").cast("int").alias("reported_rows"),
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
    )


def resume_plan(fetch_log: DataFrame, feeds: Sequence[str] = ("daily_bars", "indicators")) -> DataFrame:
    """Symbol and feed pairs whose latest request failed or was cut off by a stop.

    The latest request is by `started_at`, ties to the larger `extract_id`;
    pairs whose latest request is 'ok' or 'empty' need nothing.
    """
    rows = fetch_log.where(F.col("feed").isin(list(feeds))).withColumn(
        "symbol", normalize_code("symbol")
    )
    latest = keep_latest(rows, ["symbol", "feed"], ("started_at", "extract_id"))
    return latest.where(F.col("status").isNull() | (F.col("status") == "error")).select(
        "symbol",
        "feed",
        "extract_id",
        F.coalesce(F.col("status"), F.lit("unfinished")).alias("last_status"),
        "range_start",
    )
