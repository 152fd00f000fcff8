-- uses: instruments_by_quote, stream_kline_refresh
SELECT symbol, timestamp, open, high, low, close, volume, turnover
FROM stream_kline_refresh AS b JOIN instruments_by_quote AS c ON c.asset_type = b.asset_type AND c.id = b.symbol
WHERE b.asset_type = 'contract' AND freq = '1d' AND quote = 'USDT' AND start_date <= end_date
  AND timestamp >= '2024-01-01' AND date_trunc('month', timestamp) BETWEEN date_trunc('month', start_date) AND end_date
