-- uses: usable_trades
WITH totals AS (
    SELECT asset_type, symbol, date, sum(price * size) AS turnover
    FROM usable_trades WHERE symbol LIKE '%USDT' GROUP BY ALL
), ranked AS (
    SELECT asset_type, date,
           row_number() OVER (PARTITION BY asset_type, date ORDER BY turnover DESC, symbol)::INT AS rank,
           symbol, turnover, turnover / sum(turnover) OVER (PARTITION BY asset_type, date) AS share
    FROM totals
)
SELECT * FROM ranked
LEFT JOIN (SELECT asset_type, symbol, date + 1 AS date, rank AS previous_rank FROM ranked)
    USING (asset_type, symbol, date)
WHERE rank <= 10
