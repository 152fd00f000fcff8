-- uses: trade_day_outcomes
SELECT asset_type, symbol, date AS period_start, status, CASE WHEN status <> 'skipped' THEN n_lines END AS n_rows,
       TIMESTAMP '2024-03-15 12:00:00' AS as_of, CASE WHEN status = 'failed' THEN 'no sound archive came' END AS error
FROM trade_day_outcomes
WHERE date >= '2024-02-22'
