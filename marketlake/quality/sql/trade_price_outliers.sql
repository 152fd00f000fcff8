-- uses: screened_trades
SELECT asset_type, symbol, event_time, coalesce(trdmatchid, id::VARCHAR) AS trade_id, price, median_price
FROM screened_trades
WHERE outlier
