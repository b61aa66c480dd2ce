"""Reference SQL (DuckDB dialect) for the source tables, used to test the Spark code.

Each constant is a complete query over the input tables registered as views
under their own names (``bar_downloads``, ``bar_files``, ``run_requests``,
``trades``). They state what each source returns in plain SQL; the tests run
them in DuckDB and compare with the Spark results.
"""

# Valid download rows with the exchange-local day: the first ten characters of
# bar_time must be a zero-padded yyyy-MM-dd date.
VALID_DOWNLOADS_CTE = """
typed_downloads AS (
    SELECT upper(trim(ticker)) AS ticker,
           CASE WHEN regexp_full_match(substr(bar_time, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
                THEN try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d')::DATE END AS date,
           open, high, low, close, volume, dividends, stock_splits, capital_gains,
           load_id, loaded_at
    FROM bar_downloads
),
valid_downloads AS (
    SELECT * FROM typed_downloads WHERE date IS NOT NULL AND close IS NOT NULL
)"""

_VERSION_ORDER = """loaded_at DESC, load_id DESC, close DESC, volume DESC NULLS LAST,
                  open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                  dividends DESC NULLS LAST, stock_splits DESC NULLS LAST,
                  capital_gains DESC NULLS LAST"""

NORMALIZED_BARS_CTE = VALID_DOWNLOADS_CTE + f""",
bars AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits,
           capital_gains, load_id, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {_VERSION_ORDER}) AS rn
          FROM valid_downloads)
    WHERE rn = 1
)"""

NORMALIZE_BARS_SQL = f"WITH {NORMALIZED_BARS_CTE}\nSELECT * FROM bars"

UNIVERSE_CTE = """
universe AS (
    SELECT DISTINCT upper(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS ticker
    FROM (SELECT unnest(symbols) AS s FROM run_requests)
    WHERE s IS NOT NULL AND upper(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) <> ''
)"""

SELECT_UNIVERSE_SQL = f"""WITH {NORMALIZED_BARS_CTE}, {UNIVERSE_CTE}
SELECT * FROM bars WHERE ticker IN (SELECT ticker FROM universe)"""

LOOKBACK_PERIOD_SQL = f"""WITH {NORMALIZED_BARS_CTE},
ends AS (SELECT *, max(date) OVER (PARTITION BY ticker) AS as_of FROM bars)
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, capital_gains,
       load_id, loaded_at
FROM ends
WHERE date > (as_of - INTERVAL 12 MONTH)::DATE AND date <= as_of"""

RESAMPLE_BARS_SQL = """
WITH valid AS (
    SELECT DISTINCT ticker, trade_id, ts, price, size
    FROM trades
    WHERE price IS NOT NULL AND price > 0 AND size IS NOT NULL
),
keyed AS (
    SELECT *, to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS bar_start FROM valid
)
SELECT ticker, bar_start,
       arg_min(price, (ts, trade_id, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id, price)) AS close, sum(size)::BIGINT AS volume,
       count(*)::BIGINT AS trades
FROM keyed
GROUP BY ticker, bar_start"""

# Lines of every cached file with their typed fields, matched by header name.
FILE_LINES_CTE = """
split_files AS (
    SELECT path, modified_at,
           upper(regexp_replace(string_split(path, '/')[-1], '_raw\\.csv$', '')) AS ticker,
           list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, chr(13) || '$', ''))
               AS all_lines
    FROM bar_files
),
data_lines AS (
    SELECT path, modified_at, ticker, string_split(all_lines[1], ',') AS header,
           list_filter(all_lines[2:], lambda x: x <> '') AS data
    FROM split_files
),
file_lines AS (
    SELECT path, modified_at, ticker, header, unnest(data) AS text,
           unnest(generate_series(1, len(data))) AS line
    FROM data_lines
),
fields AS (
    SELECT *, string_split(text, ',') AS f,
           list_position(header, 'Date') AS i_date, list_position(header, 'Open') AS i_open,
           list_position(header, 'High') AS i_high, list_position(header, 'Low') AS i_low,
           list_position(header, 'Close') AS i_close, list_position(header, 'Volume') AS i_volume,
           list_position(header, 'Dividends') AS i_div,
           list_position(header, 'Stock Splits') AS i_split,
           list_position(header, 'Capital Gains') AS i_gain
    FROM file_lines
),
raw_fields AS (
    SELECT path, modified_at, ticker, line, text, len(f) = len(header) AS same_width,
           nullif(f[i_date], '') AS s_date, nullif(f[i_open], '') AS s_open,
           nullif(f[i_high], '') AS s_high, nullif(f[i_low], '') AS s_low,
           nullif(f[i_close], '') AS s_close, nullif(f[i_volume], '') AS s_volume,
           nullif(f[i_div], '') AS s_div, nullif(f[i_split], '') AS s_split,
           nullif(f[i_gain], '') AS s_gain
    FROM fields
),
typed_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(s_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
                THEN try_strptime(substr(s_date, 1, 10), '%Y-%m-%d')::DATE END AS date,
           try_cast(s_open AS DOUBLE) AS open, try_cast(s_high AS DOUBLE) AS high,
           try_cast(s_low AS DOUBLE) AS low, try_cast(s_close AS DOUBLE) AS close,
           CASE WHEN regexp_full_match(s_volume, '\\s*[+-]?\\d+\\s*')
                THEN try_cast(s_volume AS BIGINT) END AS volume,
           try_cast(s_div AS DOUBLE) AS dividends, try_cast(s_split AS DOUBLE) AS stock_splits,
           try_cast(s_gain AS DOUBLE) AS capital_gains
    FROM raw_fields
),
judged_lines AS (
    SELECT *,
           CASE WHEN NOT same_width THEN 'malformed'
                WHEN (s_open IS NOT NULL AND open IS NULL) OR (s_high IS NOT NULL AND high IS NULL)
                  OR (s_low IS NOT NULL AND low IS NULL) OR (s_close IS NOT NULL AND close IS NULL)
                  OR (s_volume IS NOT NULL AND volume IS NULL)
                  OR (s_div IS NOT NULL AND dividends IS NULL)
                  OR (s_split IS NOT NULL AND stock_splits IS NULL)
                  OR (s_gain IS NOT NULL AND capital_gains IS NULL) THEN 'malformed'
                WHEN date IS NULL THEN 'no_date'
                WHEN close IS NULL THEN 'no_close'
           END AS reason
    FROM typed_lines
)"""

SCAN_BARS_CSV_SQL = f"""WITH {FILE_LINES_CTE}
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, capital_gains,
       path, line::BIGINT AS line
FROM judged_lines
WHERE reason IS NULL OR reason = 'no_close'"""

QUARANTINE_BAD_BARS_SQL = f"""WITH {FILE_LINES_CTE}
SELECT 'bar_downloads' AS source, CAST(load_id AS VARCHAR) AS ref, ticker,
       NULL::BIGINT AS line, bar_time AS raw,
       CASE WHEN NOT coalesce(regexp_full_match(substr(bar_time, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}'), false)
                 OR try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') IS NULL THEN 'no_date'
            ELSE 'no_close' END AS reason
FROM bar_downloads
WHERE bar_time IS NULL
   OR NOT regexp_full_match(substr(bar_time, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
   OR try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') IS NULL
   OR close IS NULL
UNION ALL
SELECT 'bar_files', path, ticker, line::BIGINT, text, reason
FROM judged_lines WHERE reason IS NOT NULL"""

# Each ticker's bars from its chosen cache file (latest modified_at, then path).
CACHED_BARS_CTE = FILE_LINES_CTE + """,
chosen_files AS (
    SELECT path FROM (
        SELECT path, row_number() OVER (
            PARTITION BY upper(regexp_replace(string_split(path, '/')[-1], '_raw\\.csv$', ''))
            ORDER BY modified_at DESC, path DESC) AS rn
        FROM bar_files)
    WHERE rn = 1
),
cached AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, capital_gains
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY line DESC) AS rn
          FROM judged_lines
          WHERE (reason IS NULL) AND path IN (SELECT path FROM chosen_files))
    WHERE rn = 1
)"""

FALLBACK_CTE = NORMALIZED_BARS_CTE + ", " + CACHED_BARS_CTE + """,
fallback AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, capital_gains,
           'live' AS source
    FROM bars
    UNION ALL
    SELECT *, 'cached' FROM cached WHERE ticker NOT IN (SELECT ticker FROM bars)
)"""

SOURCE_FALLBACK_SQL = f"WITH {FALLBACK_CTE}\nSELECT * FROM fallback"

INGEST_REPORT_SQL = f"""WITH {FALLBACK_CTE}, {UNIVERSE_CTE},
stats AS (
    SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
           max(source) AS source
    FROM fallback GROUP BY ticker
)
SELECT u.ticker, coalesce(s.source, 'failed') AS status, coalesce(s.n, 0)::BIGINT AS rows,
       s.first_date, s.last_date
FROM universe u LEFT JOIN stats s USING (ticker)"""

MERGE_BAR_LOADS_SQL = f"""WITH {NORMALIZED_BARS_CTE},
history AS (
    SELECT ticker, date, count(DISTINCT load_id)::BIGINT AS loads,
           min(loaded_at) AS first_loaded_at,
           count(DISTINCT (open, high, low, close, volume)) > 1 AS revised
    FROM valid_downloads GROUP BY ticker, date
)
SELECT b.*, h.loads, h.first_loaded_at, h.revised
FROM bars b JOIN history h USING (ticker, date)"""

BAR_REVISION_REPORT_SQL = f"""WITH {NORMALIZED_BARS_CTE},
history AS (
    SELECT ticker, date,
           count(DISTINCT (open, high, low, close, volume))::BIGINT AS versions,
           count(DISTINCT load_id)::BIGINT AS loads,
           arg_min(close, (loaded_at, load_id, close)) AS first_close,
           min(loaded_at) AS first_loaded_at
    FROM valid_downloads GROUP BY ticker, date
)
SELECT h.ticker, h.date, h.versions, h.loads, h.first_close, b.close AS current_close,
       b.close / nullif(h.first_close, 0) - 1 AS close_change,
       h.first_loaded_at, b.loaded_at AS current_loaded_at
FROM history h JOIN bars b USING (ticker, date)
WHERE h.versions > 1"""

TRADE_QUALITY_REPORT_SQL = """
WITH delivered AS (
    SELECT ticker, CAST(to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*)::BIGINT AS deliveries,
           count(*) FILTER (WHERE NOT coalesce(price IS NOT NULL AND price > 0 AND size IS NOT NULL, false))::BIGINT
               AS invalid
    FROM trades GROUP BY ALL
),
firsts AS (
    SELECT ticker, ts, min(received_at) AS received_at, count(*) AS copies
    FROM trades WHERE price IS NOT NULL AND price > 0 AND size IS NOT NULL
    GROUP BY trade_id, ticker, ts, price, size
),
judged AS (
    SELECT ticker, CAST(to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*)::BIGINT AS trades, (sum(copies) - count(*))::BIGINT AS replays,
           count(*) FILTER (WHERE epoch_us(received_at) >
                 floor(epoch_us(ts) / 3600000000) * 3600000000 + 2 * 3600000000)::BIGINT AS late_trades
    FROM firsts GROUP BY ALL
)
SELECT d.ticker, d.day, d.deliveries, d.invalid, coalesce(j.trades, 0)::BIGINT AS trades,
       coalesce(j.replays, 0)::BIGINT AS replays, coalesce(j.late_trades, 0)::BIGINT AS late_trades
FROM delivered d LEFT JOIN judged j USING (ticker, day)"""


BAR_GAPS_SQL = f"""WITH {NORMALIZED_BARS_CTE},
listed AS (SELECT ticker, date, regexp_extract(ticker, '[.][^.]*$') AS exchange FROM bars),
days AS (SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS day
         FROM (SELECT DISTINCT exchange, date FROM listed)),
spans AS (SELECT ticker, exchange, min(date) AS first, max(date) AS last FROM listed GROUP BY ALL),
missed AS (
    SELECT s.ticker, d.date, d.day - row_number() OVER (PARTITION BY s.ticker ORDER BY d.date) AS stretch
    FROM spans s JOIN days d ON d.exchange = s.exchange AND d.date BETWEEN s.first AND s.last
    WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.date = d.date)
),
stretches AS (SELECT ticker, min(date) AS missing_from, max(date) AS missing_to, count(*)::BIGINT AS days
              FROM missed GROUP BY ticker, stretch)
SELECT *, (SELECT max(date) FROM bars b WHERE b.ticker = s.ticker AND b.date < missing_from) AS bar_before,
       (SELECT min(date) FROM bars b WHERE b.ticker = s.ticker AND b.date > missing_to) AS bar_after
FROM stretches s"""
