-- uses: stored_bars, instrument_catalog
WITH closes AS (SELECT * FROM stored_bars WHERE asset_type = 'spot' AND isfinite(close) AND close > 0)
SELECT p.symbol, p.freq, p.timestamp, p.close, b.close / q.close AS implied_close, p.close / implied_close AS ratio
FROM closes AS p
JOIN instrument_catalog AS c ON c.asset_type = 'spot' AND c.id = p.symbol AND quote <> 'USDT'
JOIN closes AS b ON b.symbol = base || 'USDT' AND b.freq = p.freq AND b.timestamp = p.timestamp
JOIN closes AS q ON q.symbol = quote || 'USDT' AND q.freq = p.freq AND q.timestamp = p.timestamp
