-- uses: usable_trades, current_rates
SELECT t.symbol, event_time, trdmatchid, price, size, settled.timestamp AS funding_time, settled.fundingrate,
       upcoming.timestamp AS next_funding_time
FROM usable_trades AS t
ASOF LEFT JOIN current_rates AS settled ON t.symbol = settled.symbol AND event_time >= settled.timestamp
ASOF LEFT JOIN current_rates AS upcoming ON t.symbol = upcoming.symbol AND event_time < upcoming.timestamp
WHERE asset_type = 'contract'
