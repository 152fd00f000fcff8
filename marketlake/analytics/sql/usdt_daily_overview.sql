-- uses: usdt_daily_bars_from_trades, stored_bars, current_rates
SELECT * REPLACE (coalesce(n_fundings, 0) AS n_fundings)
FROM (SELECT symbol, timestamp::DATE AS date, open, high, low, close, volume, turnover FROM usdt_daily_bars_from_trades)
FULL JOIN (
    SELECT symbol, timestamp::DATE AS date, close AS kline_close, volume AS kline_volume
    FROM stored_bars
    WHERE asset_type = 'contract' AND freq = '1d' AND on_grid
) USING (symbol, date)
FULL JOIN (
    SELECT symbol, timestamp::DATE AS date, count(*) AS n_fundings, last(fundingrate ORDER BY timestamp) AS last_funding
    FROM current_rates
    GROUP BY ALL
) USING (symbol, date)
WHERE date >= '2024-01-01' AND symbol IN (SELECT id FROM instruments_by_quote WHERE asset_type = 'contract' AND quote = 'USDT')
