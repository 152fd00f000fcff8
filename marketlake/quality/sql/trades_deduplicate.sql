-- uses: usable_trades
SELECT symbol, trdmatchid, event_time, raw_side AS side, size, price,
       count(*) OVER (PARTITION BY symbol, trdmatchid) AS n_copies
FROM usable_trades
WHERE trdmatchid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trdmatchid ORDER BY event_time, size, price, raw_side NULLS LAST) = 1
