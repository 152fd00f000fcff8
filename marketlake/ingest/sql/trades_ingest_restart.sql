-- uses: trade_day_outcomes
SELECT asset_type, symbol, date, n_lines AS n_rows, 1::BIGINT AS n_logged,
       if(date < '2024-03-10', 1, 2) AS logged_by_run
FROM trade_day_outcomes
WHERE status IN ('written', 'empty') AND date >= '2024-02-22'
