"""DuckDB statements that state what the jobs return, over the stored tables as views.

They are written in a different form from the Spark jobs (row-number
de-duplication, ``ASOF JOIN`` for expiries, interval joins for pooled returns)
so that a test comparing both catches a mistake in either. Each statement is a
chain of common table expressions; the fragments below are shared.
"""

from __future__ import annotations

# Characters trimmed from the ends of tickers, as an RE2 class.
_SPACE = r"[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


BARS_CTE = f"""
fetch_keyed AS (
  SELECT upper({_trim('ticker')}) AS tkey, * EXCLUDE (ticker) FROM price_fetches
),
fetch_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tkey, trade_date
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetch_keyed WHERE tkey <> ''
),
bars AS (
  SELECT tkey AS ticker, trade_date, {_nan('open')} AS open, {_nan('high')} AS high,
         {_nan('low')} AS low, {_nan('close')} AS close, {_nan('adj_close')} AS adj_close,
         volume, fetch_id, fetched_at
  FROM fetch_ranked WHERE rn = 1
)"""

FALLBACK_CTE = f"""
fb_keyed AS (
  SELECT upper({_trim('ticker')}) AS ticker,
         CAST(timezone(exchange_tz, bar_time) AS DATE) AS trade_date,
         bar_time, fetched_at, open, high, low, close, volume, dividends, stock_splits
  FROM fallback_prices
),
fb_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                               ORDER BY bar_time DESC, fetched_at DESC, open DESC, high DESC,
                                        low DESC, close DESC, volume DESC) AS rn
  FROM fb_keyed WHERE ticker <> ''
),
fallback_bars AS (
  SELECT ticker, trade_date, {_nan('open')} AS open, {_nan('high')} AS high, {_nan('low')} AS low,
         {_nan('close')} AS close, volume, {_nan('dividends')} AS dividends,
         {_nan('stock_splits')} AS stock_splits
  FROM fb_ranked WHERE rn = 1
)"""

MERGE_CTE = """
merged AS (
  SELECT ticker, trade_date, close, adj_close, 'primary' AS source FROM bars
  UNION ALL
  SELECT f.ticker, f.trade_date, f.close, CAST(NULL AS DOUBLE), 'fallback'
  FROM fallback_bars f WHERE f.ticker NOT IN (SELECT DISTINCT ticker FROM bars)
)"""

CLOSES_CTE = """
closes AS (
  SELECT ticker, trade_date, CASE WHEN source = 'primary' THEN adj_close ELSE close END AS close
  FROM merged
  WHERE (CASE WHEN source = 'primary' THEN adj_close ELSE close END) IS NOT NULL
)"""

SOURCE_CTES = [BARS_CTE, FALLBACK_CTE, MERGE_CTE, CLOSES_CTE]

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def schedule_ctes(src: str = "closes", prefix: str = "") -> list[str]:
    """Bounds, calendar, schedule and cycles over the close table ``src``; names get ``prefix``."""
    p = prefix
    return [
        f"""
{p}bounds AS (
  SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
         count(*) AS trading_days
  FROM {src} GROUP BY ticker
)""",
        f"""
{p}calendar AS (
  SELECT ticker, last_date, CAST(ms AS DATE) AS ms
  FROM (SELECT ticker, last_date,
               unnest(generate_series(date_trunc('month', first_date),
                                      date_trunc('month', last_date), INTERVAL 1 MONTH)) AS ms
        FROM {p}bounds)
)""",
        f"""
{p}nominal AS (
  SELECT ticker, last_date, CAST(year(ms) AS INTEGER) AS cycle_year,
         CAST(month(ms) AS INTEGER) AS cycle_month,
         CAST(ms + INTERVAL (((4 - (isodow(ms) - 1)) % 7 + 7) % 7 + 14) DAY AS DATE) AS nominal_date
  FROM {p}calendar
)""",
        f"""
{p}schedule AS (
  SELECT n.ticker, n.cycle_year, n.cycle_month, n.nominal_date, c.trade_date AS expiry_date,
         c.close, n.nominal_date <= n.last_date AS is_complete
  FROM {p}nominal n ASOF JOIN {src} c
    ON n.ticker = c.ticker AND c.trade_date <= n.nominal_date
)""",
        f"""
{p}cycles AS (
  SELECT ticker, cycle_year, cycle_month, {_MONTHS}[cycle_month] AS cycle_label,
         start_date, end_date, start_close, end_close,
         CASE WHEN start_close = 0 THEN NULL ELSE (end_close / start_close - 1) * 100 END
           AS return_pct,
         is_complete
  FROM (SELECT ticker, cycle_year, cycle_month,
               lag(expiry_date) OVER w AS start_date, expiry_date AS end_date,
               lag(close) OVER w AS start_close, close AS end_close, is_complete,
               row_number() OVER w AS entry_no
        FROM {p}schedule
        WINDOW w AS (PARTITION BY ticker ORDER BY cycle_year, cycle_month))
  WHERE entry_no > 1
)""",
    ]


def summary_select(src: str, group: str = "ticker") -> str:
    return f"""
SELECT {group}, cycle_month, {_MONTHS}[cycle_month] AS cycle_label,
       count(return_pct) AS observations, avg(return_pct) AS avg_return_pct,
       median(return_pct) AS median_return_pct,
       avg(CASE WHEN return_pct IS NULL THEN NULL WHEN return_pct > 0 THEN 1.0 ELSE 0.0 END) * 100
         AS win_rate,
       max(return_pct) AS best_return_pct, min(return_pct) AS worst_return_pct
FROM {src} GROUP BY {group}, cycle_month"""


def statement(ctes: list[str], final: str) -> str:
    """``WITH`` the given fragments, then ``final``."""
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n" + final.strip("\n")


HISTORY_CTES = SOURCE_CTES + schedule_ctes()

BAR_INGEST_SQL = statement([BARS_CTE], "SELECT * FROM bars")
FALLBACK_NORMALIZE_SQL = statement([FALLBACK_CTE], "SELECT * FROM fallback_bars")
FALLBACK_MERGE_SQL = statement([BARS_CTE, FALLBACK_CTE, MERGE_CTE], "SELECT * FROM merged")
CLOSE_SERIES_SQL = statement(SOURCE_CTES, "SELECT * FROM closes")
SERIES_BOUNDS_SQL = statement(HISTORY_CTES, "SELECT * FROM bounds")
EXPIRY_CALENDAR_SQL = statement(
    HISTORY_CTES, "SELECT ticker, cycle_year, cycle_month, nominal_date FROM nominal"
)
EXPIRY_SCHEDULE_SQL = statement(HISTORY_CTES, "SELECT * FROM schedule")
ROLLED_EXPIRIES_SQL = statement(
    HISTORY_CTES,
    """
SELECT ticker, cycle_year, cycle_month, nominal_date, expiry_date,
       CAST(nominal_date - expiry_date AS INTEGER) AS days_back,
       date_trunc('month', expiry_date) < date_trunc('month', nominal_date) AS into_prior_month
FROM schedule WHERE expiry_date <> nominal_date""",
)
CYCLE_RETURNS_SQL = statement(HISTORY_CTES, "SELECT * FROM cycles")
COMPLETED_CYCLES_SQL = statement(HISTORY_CTES, "SELECT * FROM cycles WHERE is_complete")
SEASONAL_SUMMARY_SQL = statement(HISTORY_CTES, summary_select("cycles"))
COMPLETED_SUMMARY_SQL = statement(
    HISTORY_CTES + ["done AS (SELECT * FROM cycles WHERE is_complete)"], summary_select("done")
)
SEASONAL_SCREENER_SQL = statement(
    HISTORY_CTES + [f"summary AS ({summary_select('cycles')})"],
    """
SELECT cycle_month, rank, ticker, avg_return_pct, win_rate, observations
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY cycle_month
                                        ORDER BY avg_return_pct DESC, ticker) AS INTEGER) AS rank
      FROM summary WHERE observations >= 5 AND avg_return_pct IS NOT NULL)
WHERE rank <= 10""",
)


# Dashboard as of 2026-12-11 with month 12 and lookback 10: the horizon starts on
# 2013-12-01 (December 1 before 2026 - max(10 + 2, 12)).
def dashboard_ctes(as_of: str = "2026-12-11", start: str = "2013-12-01", month: int = 12,
                   lookback: int = 10, completed_only: bool = False) -> list[str]:
    eligible = "h_cycles WHERE is_complete" if completed_only else "h_cycles"
    return SOURCE_CTES + [
        f"horizon AS (SELECT * FROM closes WHERE trade_date BETWEEN DATE '{start}' AND DATE '{as_of}')"
    ] + schedule_ctes("horizon", "h_") + [
        f"""
sel AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY cycle_year DESC) AS rk
    FROM (SELECT * FROM {eligible}) WHERE cycle_month = {month}) WHERE rk <= {lookback}
)""",
        f"""
sel_all AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, cycle_month ORDER BY cycle_year DESC) AS rk
    FROM (SELECT * FROM {eligible})) WHERE rk <= {lookback}
)""",
        """
h_prev AS (
  SELECT ticker, trade_date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS day_no
  FROM horizon
)""",
        """
h_daily AS (
  SELECT ticker, trade_date, close, prev_close,
         CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS daily_return
  FROM h_prev WHERE day_no > 1
)""",
        """
pooled AS (
  SELECT s.ticker, s.cycle_year, s.cycle_month, d.trade_date, d.daily_return
  FROM sel s JOIN h_daily d
    ON d.ticker = s.ticker AND d.trade_date > s.start_date AND d.trade_date <= s.end_date
)""",
        """
pooled_all AS (
  SELECT s.ticker, s.cycle_year, s.cycle_month, d.trade_date, d.daily_return
  FROM sel_all s JOIN h_daily d
    ON d.ticker = s.ticker AND d.trade_date > s.start_date AND d.trade_date <= s.end_date
)""",
        f"""
trail AS (
  SELECT c.* FROM h_cycles c
  JOIN (SELECT ticker, max(cycle_year) AS max_year FROM h_cycles GROUP BY ticker) m USING (ticker)
  WHERE c.cycle_year > m.max_year - {lookback}
)""",
        f"""
padded AS (
  SELECT * FROM trail
  UNION ALL
  SELECT y.ticker, y.cycle_year, 1, 'Jan', NULL::DATE, NULL::DATE, NULL::DOUBLE, NULL::DOUBLE,
         NULL::DOUBLE, NULL::BOOLEAN
  FROM (SELECT ticker, CAST(unnest(range(max_year - {lookback - 1}, max_year + 1)) AS INTEGER) AS cycle_year
        FROM (SELECT ticker, max(cycle_year) AS max_year FROM trail GROUP BY ticker)) y
  WHERE NOT EXISTS (SELECT 1 FROM trail t WHERE t.ticker = y.ticker AND t.cycle_year = y.cycle_year)
)""",
        """
cmonths AS (
  SELECT DISTINCT ticker, cycle_year, cycle_month, cycle_label, end_date FROM padded
  WHERE ticker IS NOT NULL AND cycle_year IS NOT NULL AND cycle_month IS NOT NULL
    AND cycle_label IS NOT NULL AND end_date IS NOT NULL
)""",
        """
segs AS (
  SELECT ticker, cycle_year, cycle_month, any_value(cycle_label) AS cycle_label,
         any_value(end_date) AS expiry, min(trade_date) AS start_date, max(trade_date) AS end_date,
         arg_min(prev_close, trade_date) AS base_close, arg_max(close, trade_date) AS end_close,
         CAST(row_number() OVER (PARTITION BY ticker, cycle_year, cycle_month ORDER BY min(trade_date))
              AS INTEGER) AS segment_no
  FROM (SELECT h.ticker, m.cycle_year, m.cycle_month, m.cycle_label, m.end_date,
               date_trunc('week', h.trade_date) AS week_start, h.trade_date, h.close, h.prev_close
        FROM h_prev h JOIN cmonths m
          ON h.ticker = m.ticker AND year(h.trade_date) = m.cycle_year
         AND month(h.trade_date) = m.cycle_month)
  GROUP BY ticker, cycle_year, cycle_month, week_start
)""",
        """
seg_flags AS (
  SELECT *, coalesce(lag(is_opex) OVER (PARTITION BY ticker, cycle_year, cycle_month
                                        ORDER BY segment_no), false) AS after_opex
  FROM (SELECT *, start_date <= expiry AND expiry <= end_date AS is_opex FROM segs)
)""",
        """
buckets AS (
  SELECT *, 'week_1' AS bucket_key, 'Week 1' AS bucket_label, 1 AS bucket_order
  FROM seg_flags WHERE segment_no = 1
  UNION ALL SELECT *, 'week_2', 'Week 2', 2 FROM seg_flags WHERE segment_no = 2
  UNION ALL SELECT *, 'opex_week', 'OPEX Week', 3 FROM seg_flags WHERE is_opex
  UNION ALL SELECT *, 'post_opex_week', 'Post-OPEX Week', 4 FROM seg_flags WHERE after_opex
)""",
        """
bucket_returns AS (
  SELECT ticker, cycle_year, cycle_month, cycle_label, bucket_key, bucket_label, bucket_order,
         start_date, end_date,
         CASE WHEN base_close = 0 THEN NULL ELSE (end_close / base_close - 1) * 100 END AS return_pct
  FROM buckets WHERE base_close IS NOT NULL
)""",
        """
by_month AS (
  SELECT ticker, cycle_month, cycle_label, bucket_key, bucket_label, bucket_order,
         count(return_pct) AS observations, avg(return_pct) AS mean_return_pct,
         stddev_samp(return_pct) AS std_return_pct
  FROM bucket_returns
  GROUP BY ticker, cycle_month, cycle_label, bucket_key, bucket_label, bucket_order
)""",
        f"""
ytd_years AS (
  SELECT ticker, year, rk = 1 AS is_current
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS rk,
               count(*) OVER (PARTITION BY ticker) AS n_years
        FROM (SELECT DISTINCT ticker, CAST(year(trade_date) AS INTEGER) AS year FROM h_daily))
  WHERE rk <= {lookback + 1} AND n_years >= 2
)""",
        """
ytd_paths AS (
  SELECT d.ticker, y.year, CAST(row_number() OVER w AS INTEGER) AS trading_day_of_year,
         d.trade_date, d.daily_return,
         (product(1 + coalesce(d.daily_return, 0)) OVER w - 1) * 100 AS cum_return_pct
  FROM h_daily d JOIN ytd_years y ON d.ticker = y.ticker AND year(d.trade_date) = y.year
  WINDOW w AS (PARTITION BY d.ticker, y.year ORDER BY d.trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)""",
        """
ytd_prior AS (
  SELECT p.ticker, p.trading_day_of_year, avg(p.cum_return_pct) AS mean_cum_return_pct,
         count(*) AS years
  FROM ytd_paths p JOIN ytd_years y ON p.ticker = y.ticker AND p.year = y.year AND NOT y.is_current
  GROUP BY p.ticker, p.trading_day_of_year
)""",
    ]


def metrics_select(cycles: str, days: str, months: str) -> str:
    return f"""
SELECT t.ticker, m.cycle_month, coalesce(c.n, 0) AS observations, c.mean_return_pct,
       c.std_return_pct, d.sd * 100 AS daily_vol_pct,
       CASE WHEN d.sd = 0 THEN NULL ELSE d.mu / d.sd * sqrt(252) END AS annualized_sharpe
FROM (SELECT DISTINCT ticker FROM horizon) t
CROSS JOIN (SELECT CAST(unnest({months}) AS INTEGER) AS cycle_month) m
LEFT JOIN (SELECT ticker, cycle_month, count(*) AS n, avg(return_pct) AS mean_return_pct,
                  stddev_samp(return_pct) AS std_return_pct FROM {cycles}
           GROUP BY ticker, cycle_month) c
  ON c.ticker = t.ticker AND c.cycle_month = m.cycle_month
LEFT JOIN (SELECT ticker, cycle_month, avg(daily_return) AS mu, stddev_samp(daily_return) AS sd
           FROM {days} GROUP BY ticker, cycle_month) d
  ON d.ticker = t.ticker AND d.cycle_month = m.cycle_month"""


def _sign_class(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'missing' WHEN {c} > 0 THEN 'positive' "
            f"WHEN {c} < 0 THEN 'negative' ELSE 'zero' END")


DASH = dashboard_ctes()
HISTORY_HORIZON_SQL = statement(DASH, "SELECT * FROM horizon")
HORIZON_CYCLES_SQL = statement(DASH, "SELECT * FROM h_cycles")
LAST_N_CYCLES_SQL = statement(DASH, "SELECT * FROM sel")
DAILY_RETURNS_SQL = statement(DASH, "SELECT * FROM h_daily")
CYCLE_DAILY_RETURNS_SQL = statement(DASH, "SELECT * FROM pooled")
MONTH_METRICS_SQL = statement(DASH, metrics_select("sel", "pooled", "[12]"))
MONTH_METRICS_ALL_SQL = statement(DASH, metrics_select("sel_all", "pooled_all", "range(1, 13)"))
COMPLETED_MONTH_METRICS_SQL = statement(
    dashboard_ctes(completed_only=True), metrics_select("sel", "pooled", "[12]")
)
TRAILING_YEARS_SQL = statement(DASH, "SELECT * FROM trail")
PAD_MISSING_YEARS_SQL = statement(DASH, "SELECT * FROM padded")
MONTHLY_COMPARISON_SQL = statement(DASH, f"""
SELECT ticker, cycle_month, {_MONTHS}[cycle_month] AS cycle_label, count(return_pct) AS observations,
       avg(return_pct) AS mean_return_pct, stddev_samp(return_pct) AS std_return_pct
FROM padded GROUP BY ticker, cycle_month""")
YEAR_MONTH_MATRIX_SQL = statement(DASH, "SELECT ticker, cycle_year, " + ", ".join(
    f"max(return_pct) FILTER (WHERE cycle_month = {i + 1}) AS \"{m}\""
    for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])
) + " FROM padded GROUP BY ticker, cycle_year")
RETURN_DOMAIN_SQL = statement(DASH, """
SELECT ticker,
       CASE WHEN lo IS NULL THEN -1.0 WHEN lo >= 0 THEN 0.0 ELSE lo END AS zmin,
       CASE WHEN lo IS NULL THEN 1.0 WHEN lo >= 0 THEN (CASE WHEN hi = 0 THEN 1.0 ELSE hi END)
            WHEN hi <= 0 THEN 0.0 ELSE hi END AS zmax,
       CASE WHEN lo < 0 AND hi > 0 THEN abs(lo) / (hi - lo) END AS zero_point
FROM (SELECT ticker, min(return_pct) AS lo, max(return_pct) AS hi FROM padded GROUP BY ticker)""")
CYCLE_MONTHS_SQL = statement(DASH, "SELECT * FROM cmonths")
WEEK_SEGMENTS_SQL = statement(
    DASH, "SELECT ticker, cycle_year, cycle_month, segment_no, start_date, end_date FROM segs"
)
WEEK_BUCKETS_SQL = statement(DASH, """
SELECT ticker, cycle_year, cycle_month, bucket_key, bucket_label, bucket_order, segment_no,
       start_date, end_date FROM buckets""")
WEEK_BUCKET_RETURNS_SQL = statement(DASH, "SELECT * FROM bucket_returns")
WEEKLY_SUMMARY_SQL = statement(DASH, """
SELECT ticker, bucket_key, bucket_label, bucket_order, count(return_pct) AS observations,
       avg(return_pct) AS mean_return_pct, stddev_samp(return_pct) AS std_return_pct,
       avg(CASE WHEN return_pct IS NULL THEN NULL WHEN return_pct > 0 THEN 1.0 ELSE 0.0 END) * 100
         AS win_rate
FROM bucket_returns GROUP BY ticker, bucket_key, bucket_label, bucket_order""")
WEEKLY_BY_MONTH_SQL = statement(DASH, "SELECT * FROM by_month")
MONTH_BUCKET_MATRIX_SQL = statement(DASH, f"""
SELECT t.ticker, m.cycle_month, {_MONTHS}[m.cycle_month] AS cycle_label,
       max(mean_return_pct) FILTER (WHERE bucket_key = 'week_1') AS week_1_mean,
       max(mean_return_pct) FILTER (WHERE bucket_key = 'week_2') AS week_2_mean,
       max(mean_return_pct) FILTER (WHERE bucket_key = 'opex_week') AS opex_week_mean,
       max(mean_return_pct) FILTER (WHERE bucket_key = 'post_opex_week') AS post_opex_week_mean,
       max(std_return_pct) FILTER (WHERE bucket_key = 'week_1') AS week_1_std,
       max(std_return_pct) FILTER (WHERE bucket_key = 'week_2') AS week_2_std,
       max(std_return_pct) FILTER (WHERE bucket_key = 'opex_week') AS opex_week_std,
       max(std_return_pct) FILTER (WHERE bucket_key = 'post_opex_week') AS post_opex_week_std
FROM (SELECT DISTINCT ticker FROM by_month) t
CROSS JOIN (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS cycle_month) m
LEFT JOIN by_month b ON b.ticker = t.ticker AND b.cycle_month = m.cycle_month
GROUP BY t.ticker, m.cycle_month""")
YTD_YEARS_SQL = statement(DASH, "SELECT * FROM ytd_years")
YTD_PATHS_SQL = statement(DASH, "SELECT * FROM ytd_paths")
YTD_PRIOR_MEAN_SQL = statement(DASH, "SELECT * FROM ytd_prior")
YTD_OVERLAY_SQL = statement(DASH, """
SELECT p.ticker, 'prior_mean' AS series, p.trading_day_of_year, p.mean_cum_return_pct AS cum_return_pct,
       s.first_year, s.last_year
FROM ytd_prior p
JOIN (SELECT ticker, min(year) AS first_year, max(year) AS last_year FROM ytd_years
      WHERE NOT is_current GROUP BY ticker) s USING (ticker)
UNION ALL
SELECT p.ticker, 'current', p.trading_day_of_year, p.cum_return_pct, p.year, p.year
FROM ytd_paths p JOIN ytd_years y ON p.ticker = y.ticker AND p.year = y.year AND y.is_current""")
SIGNED_INTENSITY_SQL = statement(DASH, """
SELECT ticker, cycle_year, cycle_month, return_pct,
       CASE WHEN return_pct IS NULL THEN NULL WHEN return_pct >= 0 THEN 'gain' ELSE 'loss' END AS sign,
       CASE WHEN return_pct IS NULL THEN NULL
            WHEN return_pct >= 0 THEN (CASE WHEN g = 0 THEN 0.0 ELSE return_pct / g END)
            ELSE return_pct / l END AS intensity
FROM (SELECT *, max(CASE WHEN return_pct >= 0 THEN return_pct END) OVER (PARTITION BY ticker) AS g,
                min(CASE WHEN return_pct < 0 THEN return_pct END) OVER (PARTITION BY ticker) AS l
      FROM sel)""")
MONTH_VS_MEAN_SQL = statement(DASH, """
SELECT ticker, cycle_year, cycle_month, return_pct,
       avg(return_pct) OVER (PARTITION BY ticker) AS mean_return_pct FROM sel""")
CYCLE_REPORT_SQL = statement(DASH, f"""
SELECT ticker, cycle_year, cycle_month,
       coalesce(strftime(start_date, '%Y-%m-%d'), '') AS start_date_text,
       coalesce(strftime(end_date, '%Y-%m-%d'), '') AS end_date_text,
       coalesce(printf('%.2f', start_close), '') AS start_close_text,
       coalesce(printf('%.2f', end_close), '') AS end_close_text,
       coalesce(printf('%.2f', return_pct), '—') AS return_text,
       {_sign_class('return_pct')} AS return_class
FROM sel""")
METRICS_REPORT_SQL = statement(DASH, f"""
SELECT ticker, cycle_month,
       coalesce(printf('%+.2f', mean_return_pct) || '%', 'N/A') AS mean_text,
       coalesce(printf('%.2f', std_return_pct) || '%', 'N/A') AS std_text,
       coalesce(printf('%.2f', daily_vol_pct) || '%', 'N/A') AS vol_text,
       coalesce(printf('%.2f', annualized_sharpe), 'N/A') AS sharpe_text,
       {_sign_class('mean_return_pct')} AS mean_class
FROM ({metrics_select("sel", "pooled", "[12]")})""")


def _ticker_items(list_expr: str) -> str:
    """Normalized non-empty ticker items of a list of raw strings, in order, repeats kept."""
    return (
        f"list_filter(list_transform(flatten(list_transform(list_filter({list_expr}, lambda a: a IS NOT NULL), "
        f"lambda a: string_split(a, ','))), lambda x: upper({_trim('x')})), lambda x: x <> '')"
    )


TICKER_UNIVERSE_SQL = f"""
SELECT DISTINCT list_id, ticker
FROM (SELECT list_id, unnest({_ticker_items('[raw]')}) AS ticker FROM watchlists)"""

RUNS_CTE = f"""
run_items AS (
  SELECT run_id, unnest(items) AS ticker, generate_subscripts(items, 1) AS pos
  FROM (SELECT run_id, {_ticker_items('ticker_args')} AS items FROM study_runs)
),
run_lists AS (
  SELECT run_id, list(ticker ORDER BY pos) AS tickers
  FROM (SELECT run_id, ticker, min(pos) AS pos FROM run_items GROUP BY run_id, ticker)
  GROUP BY run_id
),
runs_checked AS (
  SELECT r.run_id,
         r.end_year >= r.start_year AND len(coalesce(l.tickers, [])) > 0 AS valid,
         CASE WHEN r.end_year < r.start_year THEN 'end_before_start'
              WHEN len(coalesce(l.tickers, [])) = 0 THEN 'no_tickers' END AS reason,
         coalesce(l.tickers, CAST([] AS VARCHAR[])) AS tickers, r.start_year, r.end_year
  FROM study_runs r LEFT JOIN run_lists l USING (run_id)
),
members AS (
  SELECT DISTINCT run_id, unnest(tickers) AS ticker, start_year, end_year FROM runs_checked WHERE valid
),
wins AS (SELECT DISTINCT ticker, start_year, end_year FROM members),
scan AS (
  SELECT w.ticker, w.start_year, w.end_year, c.trade_date, c.close
  FROM wins w JOIN closes c
    ON c.ticker = w.ticker AND c.trade_date >= make_date(w.start_year - 1, 12, 1)
   AND c.trade_date < make_date(w.end_year + 1, 1, 15)
),
scan_keyed AS (
  SELECT ticker || chr(1) || start_year || chr(1) || end_year AS ticker, trade_date, close FROM scan
)"""

_WIN_CYCLES = """
win_cycles AS (
  SELECT split_part(ticker, chr(1), 1) AS ticker,
         CAST(split_part(ticker, chr(1), 2) AS INTEGER) AS start_year,
         CAST(split_part(ticker, chr(1), 3) AS INTEGER) AS end_year,
         * EXCLUDE (ticker)
  FROM w_cycles
),
run_cycles AS (
  SELECT m.run_id, c.* EXCLUDE (start_year, end_year)
  FROM members m JOIN win_cycles c
    ON c.ticker = m.ticker AND c.start_year = m.start_year AND c.end_year = m.end_year
  WHERE c.cycle_year BETWEEN m.start_year AND m.end_year
)"""

STUDY_CTES = SOURCE_CTES + [RUNS_CTE] + schedule_ctes("scan_keyed", "w_") + [_WIN_CYCLES]

RUN_VALIDATION_SQL = statement(STUDY_CTES, "SELECT * FROM runs_checked")
BATCH_STUDY_DETAILS_SQL = statement(STUDY_CTES, """
SELECT run_id, ticker, cycle_year, cycle_month, start_date, end_date, start_close, end_close, return_pct
FROM run_cycles""")
BATCH_STUDY_SQL = statement(STUDY_CTES, summary_select("run_cycles", "run_id, ticker"))
MISSING_TICKERS_SQL = statement(STUDY_CTES, """
SELECT run_id, ticker FROM members m
WHERE NOT EXISTS (SELECT 1 FROM scan s WHERE s.ticker = m.ticker AND s.start_year = m.start_year
                                        AND s.end_year = m.end_year)""")

_SCAN = "scanned AS (SELECT * FROM closes WHERE trade_date >= DATE '2014-12-01' AND trade_date < DATE '2021-01-15')"
PRICE_SCAN_SQL = statement(SOURCE_CTES + [_SCAN], "SELECT * FROM scanned")
CYCLES_IN_YEARS_SQL = statement(
    SOURCE_CTES + [_SCAN] + schedule_ctes("scanned", "s_"),
    "SELECT * FROM s_cycles WHERE cycle_year BETWEEN 2015 AND 2020",
)
WATCHLIST_SEASONALITY_SQL = statement(
    HISTORY_CTES + [f"summary AS ({summary_select('cycles')})", f"members AS ({TICKER_UNIVERSE_SQL})"],
    "SELECT m.list_id, s.* FROM members m JOIN summary s USING (ticker)",
)


def _param(name: str) -> str:
    return f"arg_max(value, pos) FILTER (WHERE name = '{name}') AS {name}"


_REQUESTS_CTE = f"""
req_pairs AS (
  SELECT request_id, s, pos,
         CASE WHEN instr(s, '=') > 0 THEN substr(s, 1, instr(s, '=') - 1) ELSE s END AS name,
         CASE WHEN instr(s, '=') > 0 THEN substr(s, instr(s, '=') + 1) ELSE '' END AS value
  FROM (SELECT request_id, unnest(string_split(query, '&')) AS s,
               generate_subscripts(string_split(query, '&'), 1) AS pos
        FROM dashboard_requests)
),
req_raw AS (
  SELECT r.request_id, r.requested_at, r.client, p.ticker, p.month, p.lookback, p.show_weekly_std
  FROM dashboard_requests r LEFT JOIN (
    SELECT request_id, {_param('ticker')}, {_param('month')}, {_param('lookback')},
           {_param('show_weekly_std')}
    FROM req_pairs GROUP BY request_id) p USING (request_id)
),
req_decoded AS (
  SELECT request_id, requested_at, client,
         CASE WHEN ticker IS NULL THEN 'ZMKT'
              ELSE upper({_trim("url_decode(replace(ticker, '+', ' '))")}) END AS t,
         CASE WHEN month IS NULL THEN CAST(month(timezone('UTC', requested_at)) AS INTEGER)
              WHEN regexp_full_match(url_decode(replace(month, '+', ' ')), '[0-9]+')
               AND length(ltrim(url_decode(replace(month, '+', ' ')), '0')) BETWEEN 1 AND 2
               AND CAST(ltrim(url_decode(replace(month, '+', ' ')), '0') AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(ltrim(url_decode(replace(month, '+', ' ')), '0') AS INTEGER) END AS m,
         CASE WHEN lookback IS NULL THEN 10
              WHEN regexp_full_match(url_decode(replace(lookback, '+', ' ')), '[0-9]+')
               AND length(ltrim(url_decode(replace(lookback, '+', ' ')), '0')) BETWEEN 1 AND 2
               AND CAST(ltrim(url_decode(replace(lookback, '+', ' ')), '0') AS INTEGER) BETWEEN 3 AND 30
              THEN CAST(ltrim(url_decode(replace(lookback, '+', ' ')), '0') AS INTEGER) END AS n,
         CASE WHEN show_weekly_std IS NULL THEN false
              WHEN lower(url_decode(replace(show_weekly_std, '+', ' ')))
                   IN ('true', '1', 'yes', 'on', 't', 'y') THEN true
              WHEN lower(url_decode(replace(show_weekly_std, '+', ' ')))
                   IN ('false', '0', 'no', 'off', 'f', 'n') THEN false END AS w
  FROM req_raw
),
req_checked AS (
  SELECT request_id, requested_at, client, reason IS NULL AS valid, reason,
         CASE WHEN reason IS NULL THEN t END AS ticker, CASE WHEN reason IS NULL THEN m END AS month,
         CASE WHEN reason IS NULL THEN n END AS lookback,
         CASE WHEN reason IS NULL THEN w END AS show_weekly_std
  FROM (SELECT *, CASE WHEN t = '' THEN 'ticker' WHEN m IS NULL THEN 'month'
                       WHEN n IS NULL THEN 'lookback' WHEN w IS NULL THEN 'show_weekly_std' END AS reason
        FROM req_decoded)
)"""

REQUEST_VALIDATION_SQL = statement(
    [_REQUESTS_CTE],
    "SELECT request_id, valid, reason, ticker, month, lookback, show_weekly_std FROM req_checked",
)
BUNDLE_PRECOMPUTE_KEYS_SQL = statement([_REQUESTS_CTE], """
SELECT ticker, month, lookback, show_weekly_std, count(*) AS requests, count(DISTINCT client) AS clients,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM req_checked WHERE valid GROUP BY ticker, month, lookback, show_weekly_std""")


BAR_QUALITY_REPORT_SQL = statement([BARS_CTE], """
SELECT k.ticker, k.raw_rows, k.raw_rows - k.distinct_rows AS repeated_rows, k.fetches, k.bars,
       m.multi_version_bars, m.restated_bars, b.null_close_bars, b.null_adj_close_bars,
       b.zero_close_bars, b.weekend_bars, k.first_date, k.last_date
FROM (SELECT tkey AS ticker, count(*) AS raw_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_keyed f2 WHERE f2.tkey = f.tkey)) AS distinct_rows,
             count(DISTINCT fetch_id) AS fetches, count(DISTINCT trade_date) AS bars,
             min(trade_date) AS first_date, max(trade_date) AS last_date
      FROM fetch_keyed f WHERE tkey <> '' GROUP BY tkey) k
JOIN (SELECT tkey AS ticker,
             count(*) FILTER (WHERE n_fetch >= 2) AS multi_version_bars,
             count(*) FILTER (WHERE n_adj >= 2) AS restated_bars
      FROM (SELECT tkey, trade_date, count(DISTINCT fetch_id) AS n_fetch,
                   count(DISTINCT CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END) AS n_adj
            FROM fetch_keyed WHERE tkey <> '' GROUP BY tkey, trade_date)
      GROUP BY tkey) m USING (ticker)
JOIN (SELECT ticker, count(*) FILTER (WHERE close IS NULL) AS null_close_bars,
             count(*) FILTER (WHERE adj_close IS NULL) AS null_adj_close_bars,
             count(*) FILTER (WHERE close = 0) AS zero_close_bars,
             count(*) FILTER (WHERE isodow(trade_date) >= 6) AS weekend_bars
      FROM bars GROUP BY ticker) b USING (ticker)""")

# Incremental and streaming maintenance must end equal to a full rebuild.
BAR_UPSERT_SQL = BAR_INGEST_SQL
BAR_STREAM_UPSERT_SQL = BAR_INGEST_SQL
CYCLE_TABLE_REFRESH_SQL = CYCLE_RETURNS_SQL
STREAM_CYCLE_RETURNS_SQL = CYCLE_RETURNS_SQL

# Each valid request computed the direct way: its own horizon, schedule and cycles.
REQUEST_METRICS_SQL = statement(SOURCE_CTES + [_REQUESTS_CTE, """
req_valid AS (
  SELECT request_id, ticker, month, lookback, CAST(timezone('UTC', requested_at) AS DATE) AS as_of,
         make_date(CAST(year(timezone('UTC', requested_at)) AS INTEGER) - greatest(lookback + 2, 12) - 1, 12, 1)
           AS h_start
  FROM req_checked WHERE valid
),
req_closes AS (
  SELECT r.ticker || chr(1) || r.request_id AS ticker, c.trade_date, c.close
  FROM req_valid r JOIN closes c
    ON c.ticker = r.ticker AND c.trade_date BETWEEN r.h_start AND r.as_of
)"""] + schedule_ctes("req_closes", "r_") + ["""
r_daily AS (
  SELECT ticker, trade_date,
         CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS daily_return
  FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
               row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS day_no FROM req_closes)
  WHERE day_no > 1
),
r_sel AS (
  SELECT c.* FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.ticker ORDER BY c.cycle_year DESC) AS rk
    FROM r_cycles c JOIN req_valid v
      ON c.ticker = v.ticker || chr(1) || v.request_id AND c.cycle_month = v.month) c
  JOIN req_valid v ON c.ticker = v.ticker || chr(1) || v.request_id
  WHERE c.rk <= v.lookback
),
r_pool AS (
  SELECT s.ticker, d.daily_return FROM r_sel s JOIN r_daily d
    ON d.ticker = s.ticker AND d.trade_date > s.start_date AND d.trade_date <= s.end_date
)"""], """
SELECT v.request_id, v.ticker, v.month, v.lookback, coalesce(c.n, 0) AS observations,
       c.mean_return_pct, c.std_return_pct, d.sd * 100 AS daily_vol_pct,
       CASE WHEN d.sd = 0 THEN NULL ELSE d.mu / d.sd * sqrt(252) END AS annualized_sharpe
FROM req_valid v
LEFT JOIN (SELECT ticker, count(*) AS n, avg(return_pct) AS mean_return_pct,
                  stddev_samp(return_pct) AS std_return_pct FROM r_sel GROUP BY ticker) c
  ON c.ticker = v.ticker || chr(1) || v.request_id
LEFT JOIN (SELECT ticker, avg(daily_return) AS mu, stddev_samp(daily_return) AS sd
           FROM r_pool GROUP BY ticker) d
  ON d.ticker = v.ticker || chr(1) || v.request_id""")


_BUNDLE_COUNTS = {
    "last_n_cycles": "SELECT ticker, count(*) AS n FROM sel GROUP BY ticker",
    "month_metrics": "SELECT DISTINCT ticker, 1 AS n FROM horizon",
    "pad_missing_years": "SELECT ticker, count(*) AS n FROM padded GROUP BY ticker",
    "monthly_comparison": "SELECT ticker, count(DISTINCT cycle_month) AS n FROM padded GROUP BY ticker",
    "year_month_matrix": "SELECT ticker, count(DISTINCT cycle_year) AS n FROM padded GROUP BY ticker",
    "week_bucket_returns": "SELECT ticker, count(*) AS n FROM bucket_returns GROUP BY ticker",
    "weekly_summary": "SELECT ticker, count(DISTINCT bucket_key) AS n FROM bucket_returns GROUP BY ticker",
    "weekly_by_month": "SELECT ticker, count(*) AS n FROM by_month GROUP BY ticker",
    "month_bucket_matrix": "SELECT DISTINCT ticker, 12 AS n FROM by_month",
    "ytd_overlay": """SELECT ticker, sum(n) AS n FROM (
        SELECT ticker, count(*) AS n FROM ytd_prior GROUP BY ticker
        UNION ALL
        SELECT p.ticker, count(*) FROM ytd_paths p JOIN ytd_years y
          ON p.ticker = y.ticker AND p.year = y.year AND y.is_current GROUP BY p.ticker) GROUP BY ticker""",
}

DASHBOARD_BUNDLE_SQL = statement(DASH, "SELECT t.ticker, d.dataset, CAST(coalesce(c.n, 0) AS BIGINT) AS rows\n"
    "FROM (SELECT DISTINCT ticker FROM horizon) t\n"
    "CROSS JOIN (SELECT unnest([" + ", ".join(f"'{k}'" for k in _BUNDLE_COUNTS) + "]) AS dataset) d\n"
    "LEFT JOIN (" + "\nUNION ALL\n".join(
        f"SELECT ticker, '{k}' AS dataset, n FROM ({q})" for k, q in _BUNDLE_COUNTS.items()
    ) + ") c ON c.ticker = t.ticker AND c.dataset = d.dataset")
