-- uses: usable_trades
SELECT DISTINCT ON (symbol, event_time) symbol, event_time, count(*) OVER recent AS n_trades,
       sum(size) OVER recent AS volume,
       sum(price * size) OVER recent / volume AS vwap, min(price) OVER recent AS low, max(price) OVER recent AS high
FROM usable_trades
WHERE asset_type = 'contract'
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(event_time) RANGE 299999999 PRECEDING)
