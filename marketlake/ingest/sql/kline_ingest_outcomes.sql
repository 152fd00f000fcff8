-- uses: kline_month_outcomes
SELECT asset_type, symbol, freq, period_start, status,
       CASE WHEN status IN ('written', 'empty') THEN coalesce(n_bars, 0) END AS n_rows,
       TIMESTAMP '2024-03-15 12:00:00' AS as_of,
       CASE WHEN status = 'failed'
            THEN if(category IS NULL, 'the symbol belongs to no category', 'no sound fetch came') END AS error
FROM kline_month_outcomes
WHERE freq = '1d' AND period_start >= '2023-12-01'
