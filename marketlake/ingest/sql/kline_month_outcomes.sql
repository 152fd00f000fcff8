-- uses: instrument_catalog, frequencies, stored_months, fetched_bars
WITH planned AS (
    SELECT asset_type, id AS symbol, freq, category,
           unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE AS period_start
    FROM instrument_catalog, frequencies
    WHERE start_date <= end_date
), chosen AS (
    SELECT asset_type, symbol, freq, period_start, category, final,
           count(as_of) FILTER (coalesce(as_of > stored_at, true)) AS n_new,
           max(as_of) FILTER (coalesce(as_of > stored_at, true) AND sound) AS as_of
    FROM planned
    LEFT JOIN stored_months USING (asset_type, symbol, freq, period_start)
    LEFT JOIN judged_fetches USING (asset_type, symbol, freq, period_start)
    GROUP BY ALL
)
SELECT *, CASE WHEN final THEN 'skipped' WHEN category IS NULL THEN 'failed' WHEN n_new = 0 THEN 'missing'
               WHEN as_of IS NULL THEN 'failed' WHEN n_bars > 0 THEN 'written' ELSE 'empty' END AS status
FROM chosen
LEFT JOIN (SELECT asset_type, symbol, freq, period_start, as_of, count(*) AS n_bars FROM fetched_bars GROUP BY ALL)
    USING (asset_type, symbol, freq, period_start, as_of)
