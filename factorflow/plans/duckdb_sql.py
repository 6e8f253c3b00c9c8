"""DuckDB SQL stating what the reports return, used to test the Spark jobs.

The SQL runs over the landed tables registered as views under their names
(stock_daily, valuation, index_constituents, index_daily, fetch_log). Each
report is one statement: a chain of common table expressions for the stages it
depends on, followed by its own SELECT. The chain is written once and
parameterised by the grouping key, the volatility scope and the selection
parameters, so the per-index selection and the as-coded factors reuse it.
"""

from __future__ import annotations

START = "DATE '2023-05-04'"
END = "DATE '2024-04-30'"


def normalized(col: str) -> str:
    """Trim white space, then left-pad an all-digit code shorter than six with zeros."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,5}}') THEN lpad({t}, 6, '0') ELSE {t} END)"


def parsed_date(col: str) -> str:
    """`yyyy-MM-dd` or `yyyyMMdd` naming a real date, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END)"
    )


BARS = "open, close, high, low, volume, amount, amplitude, pct_change, change, turnover"
RATIOS = "pe, pe_ttm, pb, ps_ttm, dv_ttm, total_mv"
BAR_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("fetched_at", "extract_id", "volume", "amount", "close", "open", "high", "low",
              "turnover", "amplitude", "pct_change", "change")
)
RATIO_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("fetched_at", "extract_id", "pe_ttm", "pb", "pe", "ps_ttm", "dv_ttm", "total_mv")
)
PANEL = f"ts_code, trade_date, {BARS}, {RATIOS}, market_cap"


def ingest_ctes(index_code: str | None = "000300") -> str:
    """members, bars, val and idx: the loaded universe, bar, valuation and index tables.

    With index_code None the members of every index are loaded, keyed by index_code.
    """
    where = f"WHERE index_code = '{index_code}'" if index_code else ""
    sym = f"'sh{index_code or '000300'}'"
    return f"""
members_latest AS (
  SELECT index_code, {normalized('code')} AS code, name, position FROM (
    SELECT *, max(snapshot_date) OVER (PARTITION BY index_code) AS latest FROM index_constituents {where}
  ) WHERE snapshot_date = latest
),
members AS (
  SELECT index_code, code, name, position FROM (
    SELECT *, row_number() OVER (PARTITION BY index_code, code ORDER BY position, name) AS rn FROM members_latest
  ) WHERE rn = 1
),
raw_bars AS (
  SELECT {normalized('code')} AS ts_code, {parsed_date('date')} AS trade_date, {BARS}, extract_id, fetched_at
  FROM stock_daily
),
bad_extracts AS (SELECT DISTINCT extract_id FROM raw_bars WHERE trade_date IS NULL),
bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY {BAR_ORDER}) AS rn
    FROM raw_bars
    WHERE trade_date BETWEEN {START} AND {END}
      AND ts_code IN (SELECT code FROM members)
      AND extract_id NOT IN (SELECT extract_id FROM bad_extracts)
  ) WHERE rn = 1
),
val AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {normalized('ts_code')} AS ts_code, trade_date, {RATIOS}, extract_id, fetched_at,
           row_number() OVER (PARTITION BY {normalized('ts_code')}, trade_date ORDER BY {RATIO_ORDER}) AS rn
    FROM valuation
    WHERE trade_date BETWEEN {START} AND {END}
      AND {normalized('ts_code')} IN (SELECT code FROM members)
  ) WHERE rn = 1
),
idx AS (
  SELECT trade_date, open, high, low, close, volume FROM (
    SELECT date AS trade_date, open, high, low, close, volume,
           row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, extract_id DESC, close DESC, volume DESC NULLS LAST) AS rn
    FROM index_daily WHERE symbol = {sym} AND date BETWEEN {START} AND {END}
  ) WHERE rn = 1
)"""


def panel_ctes(keyed: bool = False) -> str:
    """joined, clean: the clean panel (per index_code when keyed)."""
    k = "m.index_code, " if keyed else ""
    member_join = "JOIN (SELECT DISTINCT index_code, code FROM members) m ON m.code = b.ts_code" if keyed else ""
    by = "index_code, trade_date" if keyed else "trade_date"
    return f"""
joined AS (
  SELECT {k}b.ts_code, b.trade_date, b.open, b.close, b.high, b.low, b.volume, b.amount, b.amplitude,
         b.pct_change, b.change, b.turnover, v.pe, v.pe_ttm, v.pb, v.ps_ttm, v.dv_ttm, v.total_mv
  FROM bars b JOIN val v ON v.ts_code = b.ts_code AND v.trade_date = b.trade_date {member_join}
  WHERE b.volume IS NOT NULL AND b.close IS NOT NULL
),
fills AS (SELECT {by}, median(pe_ttm) AS fill_pe, median(pb) AS fill_pb FROM joined GROUP BY {by}),
filled AS (
  SELECT j.* REPLACE (coalesce(j.pe_ttm, f.fill_pe) AS pe_ttm, coalesce(j.pb, f.fill_pb) AS pb)
  FROM joined j LEFT JOIN fills f USING ({by})
),
clean AS (
  SELECT *, close * volume / nullif(turnover, 0) * 100e0 AS market_cap FROM filled
  WHERE pe_ttm > 0 AND pe_ttm < 100 AND pb > 0 AND pb < 20
)"""


def factor_ctes(keyed: bool = False, scope: str = "symbol", name: str = "factors") -> str:
    """f_base and `name`: factors from the clean panel."""
    k = "index_code, " if keyed else ""
    if scope == "symbol":
        vol_window = f"PARTITION BY {k}ts_code ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW"
    else:
        vol_window = f"{'PARTITION BY index_code ' if keyed else ''}ORDER BY trade_date, ts_code ROWS BETWEEN 9 PRECEDING AND CURRENT ROW"
    return f"""
{name}_lags AS (
  SELECT *, lag(close, 10) OVER w AS back, lag(close) OVER w AS prev
  FROM clean WINDOW w AS (PARTITION BY {k}ts_code ORDER BY trade_date)
),
{name}_base AS (
  SELECT *, CASE WHEN pe_ttm > 0 THEN 1e0 / pe_ttm END AS value,
         CASE WHEN close > 0 AND back > 0 THEN ln(close / back) END AS momentum,
         close / nullif(prev, 0) - 1e0 AS ret
  FROM {name}_lags
),
{name}_vol AS (
  SELECT *, CASE WHEN count(ret) OVER v = 10 THEN -stddev_samp(ret) OVER v END AS low_vol
  FROM {name}_base WINDOW v AS ({vol_window})
),
{name} AS (
  SELECT {k}trade_date, ts_code, value, momentum, low_vol FROM {name}_vol
  WHERE value IS NOT NULL AND momentum IS NOT NULL AND low_vol IS NOT NULL
)"""


def selection_ctes(keyed: bool = False, factors: str = "factors", every_days: int = 3, top_n: int = 5, p: str = "") -> str:
    """bounds, rebal, scores, holdings (names prefixed by `p`)."""
    k = "index_code, " if keyed else ""
    by = "index_code, trade_date" if keyed else "trade_date"
    stats = ", ".join(
        f"avg({c}) AS mean_{c}, stddev_samp({c}) AS sd_{c}, count({c}) AS n_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}"
        for c in ("value", "momentum", "low_vol")
    )
    zs = ", ".join(
        f"CASE WHEN n_{c} < 2 THEN NULL WHEN lo_{c} = hi_{c} THEN 0e0 ELSE ({c} - mean_{c}) / sd_{c} END AS z_{c}"
        for c in ("value", "momentum", "low_vol")
    )
    match = " AND f.index_code = g.index_code" if keyed else ""
    return f"""
{p}bounds AS (SELECT {k}min(trade_date) AS min_date, max(trade_date) AS max_date FROM {factors} {'GROUP BY index_code' if keyed else ''}),
{p}grid AS (
  SELECT {k}CAST(unnest(generate_series(min_date, max_date, INTERVAL {every_days} DAY)) AS DATE) AS trade_date FROM {p}bounds
),
{p}rebal AS (SELECT DISTINCT {k}trade_date FROM {p}grid g WHERE EXISTS (
  SELECT 1 FROM {factors} f WHERE f.trade_date = g.trade_date{match})),
{p}on_dates AS (SELECT * FROM {factors} f WHERE EXISTS (
  SELECT 1 FROM {p}rebal g WHERE f.trade_date = g.trade_date{match})),
{p}stats AS (SELECT {by}, {stats} FROM {p}on_dates GROUP BY {by}),
{p}z AS (SELECT {k}ts_code, trade_date, {zs} FROM {p}on_dates JOIN {p}stats USING ({by})),
{p}scores AS (
  SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY composite_score DESC, ts_code) AS rank FROM (
    SELECT *, 0e0 + coalesce(z_value, 0e0) + coalesce(z_momentum, 0e0) + coalesce(z_low_vol, 0e0) AS composite_score
    FROM {p}z)
),
{p}holdings AS (SELECT {k}ts_code, trade_date, 1e0 / {top_n} AS weight FROM {p}scores WHERE rank <= {top_n})"""


VALUATION_CTES = """
held AS (SELECT DISTINCT ts_code FROM holdings),
hb AS (SELECT * FROM clean WHERE ts_code IN (SELECT ts_code FROM held)),
feeds AS (SELECT ts_code AS feed, trade_date FROM hb UNION ALL SELECT '~index', trade_date FROM idx),
cal AS (
  SELECT DISTINCT trade_date FROM feeds
  WHERE trade_date >= (SELECT max(f) FROM (SELECT feed, min(trade_date) AS f FROM feeds GROUP BY feed))
),
caln AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx, count(*) OVER () AS n FROM cal),
counted AS (
  SELECT s.signal_date, c.idx, c.n FROM (SELECT DISTINCT trade_date AS signal_date FROM holdings) s
  JOIN caln c ON c.trade_date = s.signal_date WHERE c.idx < c.n
),
spans AS (
  SELECT signal_date, idx + 1 AS start_idx, coalesce(lead(idx) OVER (ORDER BY signal_date), n) AS end_idx,
         row_number() OVER (ORDER BY signal_date) AS period
  FROM counted
),
periods AS (
  SELECT s.*, a.trade_date AS start_date, b.trade_date AS end_date
  FROM spans s JOIN caln a ON a.idx = s.start_idx JOIN caln b ON b.idx = s.end_idx
),
targets AS (
  SELECT h.ts_code, h.weight, p.period, p.start_date,
         (SELECT q.start_date FROM periods q WHERE q.period = p.period + 1) AS next_start,
         CASE WHEN p.period = (SELECT max(period) FROM periods) THEN p.end_date END AS last_end
  FROM holdings h JOIN periods p ON p.signal_date = h.trade_date
),
entry AS (
  SELECT t.*, coalesce(
      (SELECT o.open FROM hb o WHERE o.ts_code = t.ts_code AND o.trade_date = t.start_date AND o.open IS NOT NULL),
      (SELECT max_by(b.close, b.trade_date) FROM hb b WHERE b.ts_code = t.ts_code AND b.trade_date < t.start_date)
    ) AS price,
    coalesce(
      (SELECT o.open FROM hb o WHERE o.ts_code = t.ts_code AND o.trade_date = t.next_start AND o.open IS NOT NULL),
      (SELECT max_by(b.close, b.trade_date) FROM hb b WHERE b.ts_code = t.ts_code AND b.trade_date < t.next_start),
      (SELECT max_by(b.close, b.trade_date) FROM hb b WHERE b.ts_code = t.ts_code AND b.trade_date <= t.last_end)
    ) AS exit_price
  FROM targets t
),
priced AS (SELECT * FROM entry WHERE price IS NOT NULL),
returns AS (
  SELECT p.*, coalesce(g.r, 0e0) AS period_return FROM periods p
  LEFT JOIN (SELECT period, sum(weight * (exit_price / price - 1e0)) AS r FROM priced GROUP BY period) g USING (period)
),
capital AS (
  SELECT *, 1e7 * coalesce(product(1e0 + period_return) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1e0) AS start_capital
  FROM returns
),
calp AS (SELECT c.trade_date, p.period FROM caln c LEFT JOIN periods p ON c.idx BETWEEN p.start_idx AND p.end_idx),
moves AS (
  SELECT c.trade_date, sum(t.weight * (
      (SELECT max_by(b.close, b.trade_date) FROM hb b WHERE b.ts_code = t.ts_code AND b.trade_date <= c.trade_date)
      / t.price - 1e0)) AS mv
  FROM calp c JOIN priced t ON t.period = c.period GROUP BY c.trade_date
),
daily AS (
  SELECT c.trade_date,
         CASE WHEN c.period IS NULL THEN 1e7 ELSE k.start_capital * (1e0 + coalesce(m.mv, 0e0)) END AS nav,
         (SELECT max_by(i.close, i.trade_date) FROM idx i WHERE i.trade_date <= c.trade_date) AS benchmark_close
  FROM calp c LEFT JOIN capital k USING (period) LEFT JOIN moves m USING (trade_date)
),
evaluated AS (
  SELECT trade_date, nav, benchmark_close,
         nav / first_value(nav) OVER (ORDER BY trade_date) * 100e0 AS norm_strategy,
         benchmark_close / first_value(benchmark_close) OVER (ORDER BY trade_date) * 100e0 AS norm_benchmark
  FROM daily
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_SEL = _with(ingest_ctes(), panel_ctes(), factor_ctes(), selection_ctes())
_VAL = _with(ingest_ctes(), panel_ctes(), factor_ctes(), selection_ctes(), VALUATION_CTES)

INGEST_UNIVERSE_SQL = _with(ingest_ctes()) + "SELECT code, name, position FROM members"
LIMIT_UNIVERSE_SQL = _with(ingest_ctes()) + "SELECT code, name, position FROM members ORDER BY position LIMIT 20"
INGEST_DAILY_BARS_SQL = _with(ingest_ctes()) + f"SELECT ts_code, trade_date, {BARS} FROM bars"
INGEST_VALUATION_SQL = _with(ingest_ctes()) + f"SELECT ts_code, trade_date, {RATIOS} FROM val"
INGEST_INDEX_BARS_SQL = _with(ingest_ctes()) + "SELECT * FROM idx"
CLEAN_PANEL_SQL = _with(ingest_ctes(), panel_ctes()) + f"SELECT {PANEL} FROM clean"
SORT_PANEL_SQL = _with(ingest_ctes(), panel_ctes()) + (
    "SELECT row_number() OVER (ORDER BY trade_date, ts_code) AS row_num, trade_date, ts_code FROM clean"
)
EXPORT_CLEAN_PANEL_CSV_SQL = _with(ingest_ctes(), panel_ctes()) + (
    f"SELECT row_number() OVER (ORDER BY trade_date, ts_code) AS row_num, {PANEL} FROM clean"
)
DAILY_RETURNS_SQL = _with(ingest_ctes(), panel_ctes()) + (
    "SELECT ts_code, trade_date, close / nullif(lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date), 0) - 1e0 AS ret FROM clean"
)
FACTOR_PANEL_SQL = _with(ingest_ctes(), panel_ctes(), factor_ctes()) + "SELECT * FROM factors"
FACTOR_PANEL_AS_CODED_SQL = _with(ingest_ctes(), panel_ctes(), factor_ctes(scope="panel")) + "SELECT * FROM factors"
FACTOR_PANEL_INCREMENTAL_SQL = _with(ingest_ctes(), panel_ctes(), factor_ctes()) + (
    "SELECT * FROM factors WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'"
)
DATE_BOUNDS_SQL = _SEL + "SELECT min_date, max_date FROM bounds"
REBALANCE_DATES_SQL = _SEL + "SELECT trade_date FROM rebal"
REBALANCE_SCORES_SQL = _SEL + (
    "SELECT ts_code, trade_date, z_value, z_momentum, z_low_vol, composite_score, CAST(rank AS INTEGER) AS rank FROM scores"
)
BUILD_PORTFOLIO_SQL = _SEL + "SELECT ts_code, trade_date, weight FROM holdings"
HELD_SYMBOLS_SQL = _SEL + "SELECT DISTINCT ts_code FROM holdings"
EXITED_POSITIONS_SQL = _SEL[:-1] + """,
hd AS (SELECT DISTINCT trade_date FROM holdings),
steps AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_date FROM hd)
SELECT s.trade_date, h.ts_code FROM steps s JOIN holdings h ON h.trade_date = s.prev_date
WHERE s.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM holdings x WHERE x.trade_date = s.trade_date AND x.ts_code = h.ts_code)
"""
HOLDING_TURNOVER_SQL = _SEL[:-1] + """,
hd AS (SELECT DISTINCT trade_date FROM holdings),
steps AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_date FROM hd WHERE TRUE),
cur AS (SELECT s.trade_date, h.ts_code, h.weight FROM steps s JOIN holdings h ON h.trade_date = s.trade_date WHERE s.prev_date IS NOT NULL),
bef AS (SELECT s.trade_date, h.ts_code, h.weight FROM steps s JOIN holdings h ON h.trade_date = s.prev_date),
pairs AS (
  SELECT coalesce(c.trade_date, b.trade_date) AS trade_date, c.weight AS w_now, b.weight AS w_before
  FROM cur c FULL OUTER JOIN bef b ON b.trade_date = c.trade_date AND b.ts_code = c.ts_code
)
SELECT trade_date, CAST(count(*) FILTER (WHERE w_before IS NULL) AS BIGINT) AS entered,
       CAST(count(*) FILTER (WHERE w_now IS NULL) AS BIGINT) AS exited,
       sum(abs(coalesce(w_now, 0e0) - coalesce(w_before, 0e0))) / 2e0 AS turnover
FROM pairs GROUP BY trade_date
"""
MULTI_INDEX_SELECTION_SQL = _with(
    ingest_ctes(None), panel_ctes(True), factor_ctes(True), selection_ctes(True)
) + "SELECT index_code, ts_code, trade_date, weight FROM holdings"
VOL_SCOPE_OVERLAP_SQL = _with(
    ingest_ctes(), panel_ctes(), factor_ctes(), factor_ctes(scope="panel", name="factors_b"),
    selection_ctes(), selection_ctes(factors="factors_b", p="b_"),
) + """
SELECT d.trade_date,
       CAST((SELECT count(*) FROM holdings a WHERE a.trade_date = d.trade_date) AS BIGINT) AS picks_symbol,
       CAST((SELECT count(*) FROM b_holdings b WHERE b.trade_date = d.trade_date) AS BIGINT) AS picks_panel,
       CAST((SELECT count(*) FROM holdings a JOIN b_holdings b USING (trade_date, ts_code)
             WHERE a.trade_date = d.trade_date) AS BIGINT) AS shared
FROM (SELECT trade_date FROM rebal UNION SELECT trade_date FROM b_rebal) d
"""
VALUATION_CALENDAR_SQL = _VAL + "SELECT trade_date FROM cal"
HOLDING_PERIODS_SQL = _VAL + "SELECT signal_date, start_date, end_date FROM periods"
ASOF_PRICES_SQL = _VAL + """
SELECT h.ts_code, c.trade_date,
       (SELECT max_by(b.close, b.trade_date) FROM hb b WHERE b.ts_code = h.ts_code AND b.trade_date <= c.trade_date) AS close
FROM held h, cal c
"""
PERIOD_RETURNS_SQL = _VAL + "SELECT signal_date, start_date, period_return, start_capital FROM capital"
REBALANCE_TRADES_SQL = _VAL + """,
now_t AS (SELECT t.period, t.ts_code, k.start_capital * t.weight AS target_value FROM priced t JOIN capital k USING (period)),
before_t AS (
  SELECT t.period + 1 AS period, t.ts_code, k.start_capital * t.weight * t.exit_price / t.price AS held_value
  FROM priced t JOIN capital k USING (period) WHERE t.period + 1 <= (SELECT max(period) FROM periods)
)
SELECT k.start_date AS trade_date, coalesce(n.ts_code, b.ts_code) AS ts_code,
       coalesce(b.held_value, 0e0) AS held_value, coalesce(n.target_value, 0e0) AS target_value,
       coalesce(n.target_value, 0e0) - coalesce(b.held_value, 0e0) AS trade_value
FROM now_t n FULL OUTER JOIN before_t b ON b.period = n.period AND b.ts_code = n.ts_code
JOIN capital k ON k.period = coalesce(n.period, b.period)
"""
EVALUATE_PORTFOLIO_SQL = _VAL + (
    "SELECT trade_date, nav, benchmark_close, norm_strategy, norm_benchmark, norm_strategy - norm_benchmark AS excess FROM evaluated"
)
PERFORMANCE_SUMMARY_SQL = _VAL + """
SELECT initial_value, final_value, (final_value / initial_value - 1e0) * 100e0 AS total_return,
       (b1 / b0 - 1e0) * 100e0 AS benchmark_return,
       (final_value / initial_value - 1e0) * 100e0 - (b1 / b0 - 1e0) * 100e0 AS excess_return
FROM (SELECT min_by(nav, trade_date) AS initial_value, max_by(nav, trade_date) AS final_value,
             min_by(benchmark_close, trade_date) AS b0, max_by(benchmark_close, trade_date) AS b1 FROM evaluated)
WHERE initial_value > 0 AND b0 > 0
"""
RESUME_PLAN_SQL = f"""
SELECT symbol, feed, extract_id, coalesce(status, 'unfinished') AS last_status, range_start FROM (
  SELECT {normalized('symbol')} AS symbol, feed, extract_id, status, range_start,
         row_number() OVER (PARTITION BY {normalized('symbol')}, feed ORDER BY started_at DESC, extract_id DESC) AS rn
  FROM fetch_log WHERE feed IN ('daily_bars', 'indicators')
) WHERE rn = 1 AND (status IS NULL OR status = 'error')
"""
FETCH_LOG_RECONCILE_SQL = """
WITH counts AS (
  SELECT 'stock_daily' AS t, extract_id, sum(n) AS landed, count(*) AS dist
  FROM (SELECT *, count(*) AS n FROM stock_daily GROUP BY ALL) GROUP BY extract_id
  UNION ALL
  SELECT 'valuation', extract_id, sum(n), count(*) FROM (SELECT *, count(*) AS n FROM valuation GROUP BY ALL) GROUP BY extract_id
  UNION ALL
  SELECT 'index_daily', extract_id, sum(n), count(*) FROM (SELECT *, count(*) AS n FROM index_daily GROUP BY ALL) GROUP BY extract_id
)
SELECT l.extract_id, l.feed, coalesce(l.status, 'unfinished') AS status, l.row_count AS reported_rows,
       CAST(coalesce(c.landed, 0) AS BIGINT) AS landed_rows, CAST(coalesce(c.dist, 0) AS BIGINT) AS distinct_rows
FROM fetch_log l LEFT JOIN counts c ON c.extract_id = l.extract_id AND c.t = CASE l.feed
  WHEN 'daily_bars' THEN 'stock_daily' WHEN 'live_bars' THEN 'stock_daily'
  WHEN 'indicators' THEN 'valuation' WHEN 'index_bars' THEN 'index_daily' END
"""
VALIDATE_DAILY_BARS_SQL = _with(ingest_ctes()) + f"""
SELECT extract_id, code, date, fetched_at, reason FROM (
  SELECT extract_id, code, date, fetched_at, CASE
    WHEN {parsed_date('date')} IS NULL THEN 'bad_date'
    WHEN extract_id IN (SELECT extract_id FROM bad_extracts) THEN 'bad_extract'
    WHEN {parsed_date('date')} NOT BETWEEN {START} AND {END} THEN 'out_of_window'
    WHEN {normalized('code')} NOT IN (SELECT code FROM members) THEN 'not_member' END AS reason
  FROM stock_daily
) WHERE reason IS NOT NULL
"""
VALIDATE_VALUATION_SQL = _with(ingest_ctes()) + f"""
SELECT extract_id, ts_code, trade_date, fetched_at, reason FROM (
  SELECT extract_id, ts_code, trade_date, fetched_at, CASE
    WHEN ts_code NOT IN (SELECT code FROM members) THEN 'not_member'
    WHEN trade_date NOT BETWEEN {START} AND {END} THEN 'out_of_window'
    WHEN rn > 1 THEN 'superseded' END AS reason
  FROM (SELECT extract_id, {normalized('ts_code')} AS ts_code, trade_date, fetched_at,
               row_number() OVER (PARTITION BY {normalized('ts_code')}, trade_date ORDER BY {RATIO_ORDER}) AS rn
        FROM valuation)
) WHERE reason IS NOT NULL
"""
INGEST_STATUS_SQL = _with(ingest_ctes()) + f"""
SELECT m.code AS ts_code,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN s.bad THEN 'malformed' ELSE 'ok' END AS bars_status,
       CASE WHEN v.n IS NULL THEN 'missing' ELSE 'ok' END AS valuation_status,
       CAST(coalesce(b.n, 0) AS BIGINT) AS bar_days
FROM members m
LEFT JOIN (SELECT {normalized('code')} AS c, count(*) AS n, bool_or({parsed_date('date')} IS NULL) AS bad
           FROM stock_daily GROUP BY 1) s ON s.c = m.code
LEFT JOIN (SELECT {normalized('ts_code')} AS c, count(*) AS n FROM valuation GROUP BY 1) v ON v.c = m.code
LEFT JOIN (SELECT ts_code, count(*) AS n FROM bars GROUP BY 1) b ON b.ts_code = m.code
"""
STAGE_COUNTS_SQL = _with(ingest_ctes(), panel_ctes(), factor_ctes(), selection_ctes()) + """
SELECT CAST((SELECT count(*) FROM members) AS BIGINT) AS members,
       CAST((SELECT count(DISTINCT ts_code) FROM bars) AS BIGINT) AS bar_symbols,
       CAST((SELECT count(*) FROM bars) AS BIGINT) AS bar_rows,
       CAST((SELECT count(*) FROM val) AS BIGINT) AS valuation_rows,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM factors) AS BIGINT) AS factor_rows,
       CAST((SELECT count(*) FROM rebal) AS BIGINT) AS rebalance_dates,
       CAST((SELECT count(*) FROM holdings) AS BIGINT) AS holdings,
       CAST((SELECT count(*) FROM idx) AS BIGINT) AS index_rows
"""



FACTOR_IC_SQL = _SEL[:-1] + """,
nd AS (SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS next_date FROM (SELECT DISTINCT trade_date FROM scores)),
fr AS (
  SELECT s.ts_code, s.trade_date, s.composite_score,
         (SELECT max_by(c.close, c.trade_date) FROM clean c WHERE c.ts_code = s.ts_code AND c.trade_date <= n.next_date)
         / (SELECT max_by(c.close, c.trade_date) FROM clean c WHERE c.ts_code = s.ts_code AND c.trade_date <= s.trade_date)
         - 1e0 AS forward_return
  FROM scores s JOIN nd n USING (trade_date)
),
ranked AS (
  SELECT trade_date,
         rank() OVER (PARTITION BY trade_date ORDER BY composite_score)
           + (count(*) OVER (PARTITION BY trade_date, composite_score) - 1) / 2e0 AS rs,
         rank() OVER (PARTITION BY trade_date ORDER BY forward_return)
           + (count(*) OVER (PARTITION BY trade_date, forward_return) - 1) / 2e0 AS rr
  FROM fr WHERE forward_return IS NOT NULL
)
SELECT trade_date, CAST(count(*) AS BIGINT) AS stocks, corr(rs, rr) AS rank_ic FROM ranked GROUP BY trade_date
"""
FACTOR_DECAY_SQL = _SEL[:-1] + """,
d AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS pos FROM (SELECT DISTINCT trade_date FROM scores)),
h AS (SELECT unnest([1, 2, 4]) AS horizon),
spans AS (SELECT d.trade_date, h.horizon, e.trade_date AS end_date FROM d CROSS JOIN h LEFT JOIN d e ON e.pos = d.pos + h.horizon),
fr AS (
  SELECT p.horizon, s.trade_date, s.composite_score,
         (SELECT max_by(c.close, c.trade_date) FROM clean c WHERE c.ts_code = s.ts_code AND c.trade_date <= p.end_date)
         / (SELECT max_by(c.close, c.trade_date) FROM clean c WHERE c.ts_code = s.ts_code AND c.trade_date <= s.trade_date)
         - 1e0 AS forward_return
  FROM scores s JOIN spans p USING (trade_date)
),
ranked AS (
  SELECT horizon, trade_date,
         rank() OVER (PARTITION BY horizon, trade_date ORDER BY composite_score)
           + (count(*) OVER (PARTITION BY horizon, trade_date, composite_score) - 1) / 2e0 AS rs,
         rank() OVER (PARTITION BY horizon, trade_date ORDER BY forward_return)
           + (count(*) OVER (PARTITION BY horizon, trade_date, forward_return) - 1) / 2e0 AS rr
  FROM fr WHERE forward_return IS NOT NULL
),
ic AS (SELECT horizon, trade_date, corr(rs, rr) AS rank_ic FROM ranked GROUP BY horizon, trade_date)
SELECT horizon, CAST(count(rank_ic) AS BIGINT) AS dates, avg(rank_ic) AS mean_ic, stddev_samp(rank_ic) AS ic_sd
FROM ic GROUP BY horizon
"""
MEMBERSHIP_CHANGES_SQL = f"""
WITH m AS (SELECT DISTINCT index_code, snapshot_date, {normalized('code')} AS code FROM index_constituents),
s AS (
  SELECT index_code, snapshot_date, lag(snapshot_date) OVER (PARTITION BY index_code ORDER BY snapshot_date) AS prev
  FROM (SELECT DISTINCT index_code, snapshot_date FROM m)
)
SELECT s.index_code, s.snapshot_date, n.code, 'joined' AS change FROM s JOIN m n USING (index_code, snapshot_date)
WHERE s.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m o WHERE o.index_code = s.index_code AND o.snapshot_date = s.prev AND o.code = n.code)
UNION ALL
SELECT s.index_code, s.snapshot_date, o.code, 'left' FROM s JOIN m o ON o.index_code = s.index_code AND o.snapshot_date = s.prev
WHERE NOT EXISTS (
  SELECT 1 FROM m n WHERE n.index_code = s.index_code AND n.snapshot_date = s.snapshot_date AND n.code = o.code)
"""


def _sweep_sql(sizes=(3, 5, 10), spacings=(1, 3, 7)) -> str:
    parts = []
    for n in sizes:
        for d in spacings:
            stmt = _with(ingest_ctes(), panel_ctes(), factor_ctes(), selection_ctes(every_days=d, top_n=n), VALUATION_CTES)
            stmt += PERFORMANCE_SUMMARY_SQL[len(_VAL):]
            parts.append(f"SELECT CAST({n} AS INTEGER) AS top_n, CAST({d} AS INTEGER) AS every_days, * FROM ({stmt})")
    return "\nUNION ALL\n".join(parts)


PORTFOLIO_PARAM_SWEEP_SQL = _sweep_sql()

# Report name -> SQL stating its result.
ORACLE_SQL: dict[str, str] = {
    "ingest_universe": INGEST_UNIVERSE_SQL,
    "limit_universe": LIMIT_UNIVERSE_SQL,
    "ingest_daily_bars": INGEST_DAILY_BARS_SQL,
    "ingest_valuation": INGEST_VALUATION_SQL,
    "ingest_index_bars": INGEST_INDEX_BARS_SQL,
    "ingest_status": INGEST_STATUS_SQL,
    "validate_daily_bars": VALIDATE_DAILY_BARS_SQL,
    "validate_valuation": VALIDATE_VALUATION_SQL,
    "fetch_log_reconcile": FETCH_LOG_RECONCILE_SQL,
    "resume_plan": RESUME_PLAN_SQL,
    "clean_panel": CLEAN_PANEL_SQL,
    "sort_panel": SORT_PANEL_SQL,
    "export_clean_panel_csv": EXPORT_CLEAN_PANEL_CSV_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "factor_panel": FACTOR_PANEL_SQL,
    "factor_panel_as_coded": FACTOR_PANEL_AS_CODED_SQL,
    "factor_panel_incremental": FACTOR_PANEL_INCREMENTAL_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "rebalance_dates": REBALANCE_DATES_SQL,
    "rebalance_scores": REBALANCE_SCORES_SQL,
    "build_portfolio": BUILD_PORTFOLIO_SQL,
    "held_symbols": HELD_SYMBOLS_SQL,
    "exited_positions": EXITED_POSITIONS_SQL,
    "holding_turnover": HOLDING_TURNOVER_SQL,
    "multi_index_selection": MULTI_INDEX_SELECTION_SQL,
    "vol_scope_overlap": VOL_SCOPE_OVERLAP_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "valuation_calendar": VALUATION_CALENDAR_SQL,
    "holding_periods": HOLDING_PERIODS_SQL,
    "asof_prices": ASOF_PRICES_SQL,
    "period_returns": PERIOD_RETURNS_SQL,
    "rebalance_trades": REBALANCE_TRADES_SQL,
    "evaluate_portfolio": EVALUATE_PORTFOLIO_SQL,
    "performance_summary": PERFORMANCE_SUMMARY_SQL,
    "run_all_stages": PERFORMANCE_SUMMARY_SQL,
    "portfolio_param_sweep": PORTFOLIO_PARAM_SWEEP_SQL,
    "factor_ic": FACTOR_IC_SQL,
    "membership_changes": MEMBERSHIP_CHANGES_SQL,
    "factor_decay": FACTOR_DECAY_SQL,
}
