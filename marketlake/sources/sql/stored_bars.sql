-- uses: frequencies
SELECT *, timestamp::DATE AS date, timestamp = time_bucket(width, timestamp) AS on_grid,
       coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                AND isfinite(volume) AND isfinite(turnover), false) AS complete
FROM (SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM klines)
LEFT JOIN frequencies USING (freq)
