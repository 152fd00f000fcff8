-- uses: screened_trades
SELECT asset_type, symbol, date, count(*) AS n_stretches, count(weight) AS n_two_sided,
       1e4 * sum(weight * ((ask - bid) / (ask / 2 + bid / 2))) / sum(weight) AS spread_bps
FROM (
    SELECT asset_type, symbol, date,
           sum(size) FILTER (side = 'buy') AS bought, sum(price * size) FILTER (side = 'buy') / bought AS ask,
           sum(size) FILTER (side = 'sell') AS sold, sum(price * size) FILTER (side = 'sell') / sold AS bid,
           if(isfinite(ask) AND ask > 0 AND isfinite(bid) AND bid > 0, least(bought, sold), NULL) AS weight
    FROM screened_trades WHERE NOT outlier
    GROUP BY asset_type, symbol, date, date_trunc('minute', event_time)
)
GROUP BY ALL
