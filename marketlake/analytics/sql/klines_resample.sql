-- uses: stored_bars
SELECT asset_type, symbol, b.freq AS source_freq, f.freq, time_bucket(f.width, b.timestamp) AS timestamp,
       arg_min(open, b.timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, b.timestamp) AS close,
       sum(volume) AS volume, sum(turnover) AS turnover, count(*) AS n_bars
FROM stored_bars AS b JOIN frequencies AS f ON f.place > b.place
WHERE complete AND b.freq || ' to ' || f.freq NOT IN ('4h to 6h', '1w to 1M')
GROUP BY ALL
