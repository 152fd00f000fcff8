-- uses: usable_trades
SELECT symbol, date, (row_number() OVER largest_first)::INT AS rank, event_time, trdmatchid, price, size,
       size / sum(size) OVER (PARTITION BY symbol, date) AS volume_share
FROM usable_trades
WHERE asset_type = 'contract'
WINDOW largest_first AS (PARTITION BY symbol, date ORDER BY size DESC, event_time, trdmatchid NULLS FIRST, price)
QUALIFY rank <= 5
