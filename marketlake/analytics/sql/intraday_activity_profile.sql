-- uses: stored_bars
SELECT asset_type, symbol, isodow(timestamp)::INT AS weekday, hour(timestamp)::INT AS hour, count(*) AS n_bars,
       avg(volume) AS mean_volume, avg(ln(high / low)) AS mean_range,
       avg(volume) / nullif(max(overall), 0) AS relative_volume
FROM (
    SELECT *, avg(volume) OVER (PARTITION BY asset_type, symbol) AS overall FROM stored_bars
    WHERE freq = '60m' AND isfinite(volume) AND volume >= 0 AND isfinite(high) AND low > 0 AND high >= low
)
GROUP BY ALL
