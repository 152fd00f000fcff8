-- uses: screened_trades
SELECT symbol, date, bin, max(low + bin * (high - low) / 20) AS bin_low, count(*) AS n_trades, sum(size) AS volume,
       sum(size) / max(total) AS share
FROM (
    SELECT *, min(price) OVER day AS low, max(price) OVER day AS high, sum(size) OVER day AS total,
           if(high = low, 0, least(floor((price - low) / (high - low) * 20), 19))::INT AS bin
    FROM screened_trades WHERE asset_type = 'contract' AND NOT outlier
    WINDOW day AS (PARTITION BY symbol, date)
)
GROUP BY ALL
