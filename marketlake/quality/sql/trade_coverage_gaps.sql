-- uses: listed_days, all_trades, ledger_entries
SELECT asset_type, symbol, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days,
       count(status) AS n_logged_empty
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY asset_type, symbol ORDER BY date)::INT AS run
    FROM listed_days ANTI JOIN all_trades USING (asset_type, symbol, date)
    WHERE date BETWEEN '2024-02-22' AND '2024-03-06'
)
LEFT JOIN (
    SELECT DISTINCT asset_type, symbol, period_start AS date, status
    FROM ledger_entries WHERE data_type = 'trades' AND status = 'empty'
) USING (asset_type, symbol, date)
GROUP BY asset_type, symbol, run
