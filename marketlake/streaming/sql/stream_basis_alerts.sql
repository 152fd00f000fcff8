-- uses: usable_trades
WITH minutes AS (
    SELECT asset_type, symbol, date_trunc('minute', event_time) AS minute, sum(price * size) / sum(size) AS vwap,
           count(*) AS n
    FROM usable_trades WHERE symbol LIKE '%USDT' GROUP BY ALL
)
SELECT symbol, minute, c.vwap AS contract_vwap, s.vwap AS spot_vwap, c.vwap / s.vwap AS ratio, c.n AS n_contract,
       s.n AS n_spot
FROM minutes AS c JOIN minutes AS s USING (symbol, minute)
WHERE c.asset_type = 'contract' AND s.asset_type = 'spot' AND round(ratio, 9) NOT BETWEEN 0.999 AND 1.001
