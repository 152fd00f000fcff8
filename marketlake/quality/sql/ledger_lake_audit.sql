-- uses: all_trades, stored_bars, ledger_entries
WITH held AS (
    SELECT asset_type, 'trades' AS data_type, symbol, '' AS freq, date AS period_start, count(*) AS n
    FROM all_trades WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT asset_type, 'klines', symbol, freq, date_trunc('month', timestamp)::DATE, count(*) FROM stored_bars
    GROUP BY ALL
), logged AS (
    SELECT asset_type, data_type, symbol, if(data_type = 'trades', '', freq) AS freq, period_start,
           last(coalesce(n_rows, 0) ORDER BY as_of, coalesce(n_rows, 0)) AS logged_rows
    FROM ledger_entries
    WHERE stored AND period_start IS NOT NULL AND (data_type = 'trades' OR data_type = 'klines' AND freq IS NOT NULL)
    GROUP BY ALL
)
SELECT asset_type, data_type, symbol, freq, period_start, logged_rows, coalesce(n, 0) AS stored_rows,
       CASE WHEN logged_rows IS NULL THEN 'unlogged' WHEN logged_rows > 0 AND n IS NULL THEN 'absent'
            WHEN logged_rows = 0 THEN 'leftover' ELSE 'count_differs' END AS finding
FROM logged FULL JOIN held USING (asset_type, data_type, symbol, freq, period_start)
WHERE logged_rows IS DISTINCT FROM coalesce(n, 0)
