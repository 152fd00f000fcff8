-- uses: all_trades
SELECT * FROM all_trades
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
