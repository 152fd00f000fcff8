-- uses: usdt_daily_klines_run, judged_archives
-- SQL can't open workbooks, so this states the columns that don't depend on funding.
WITH listed AS (
    SELECT id AS symbol, greatest(start_date, '2024-01-01') AS since, end_date AS until FROM instruments_by_quote
    WHERE asset_type = 'contract' AND quote = 'USDT' AND since <= until
), days AS (
    SELECT symbol, unnest(generate_series(since::DATE, until::DATE, INTERVAL 1 DAY))::DATE AS date FROM listed
), loaded AS (
    SELECT min(archive_id) AS archive_id
    FROM (SELECT *, symbol || unnest(['', '_']) || date || '.csv.gz' AS file_name FROM days)
    JOIN judged_archives USING (file_name)
    WHERE asset_type = 'contract' AND sound
    GROUP BY symbol, date
), trades AS (
    SELECT nullif(fields[2], '') AS symbol, round(try_cast(fields[1] AS DOUBLE) * 1e6) AS micros,
           try_cast(fields[4] AS DOUBLE) AS size, try_cast(fields[5] AS DOUBLE) AS price, nullif(fields[7], '') AS id,
           try_cast(fields[10] AS DOUBLE) AS value
    FROM loaded JOIN archive_lines USING (archive_id)
), computed AS (
    SELECT symbol, make_timestamp(micros::BIGINT)::DATE AS date, first(price ORDER BY micros, id NULLS FIRST, price) AS open,
           max(price) AS high, min(price) AS low, last(price ORDER BY micros, id NULLS FIRST, price) AS close,
           sum(size) AS volume, sum(value) FILTER (isfinite(value)) AS turnover
    FROM trades JOIN listed USING (symbol)
    WHERE micros BETWEEN epoch_us(since) AND epoch_us(until) AND isfinite(price + size) AND least(price, size) > 0
    GROUP BY ALL
)
SELECT * FROM computed FULL JOIN (
    SELECT symbol, timestamp::DATE AS date, close AS kline_close, volume AS kline_volume
    FROM usdt_daily_klines_run
    WHERE timestamp = date
) USING (symbol, date)
