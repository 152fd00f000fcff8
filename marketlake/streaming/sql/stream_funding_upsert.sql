-- uses: current_rates
SELECT * FROM current_rates
JOIN (
    SELECT symbol, make_timestamp(epoch_us(timestamp)) AS timestamp,
           make_timestamp(epoch_us(min(as_of))) AS first_as_of,
           count(DISTINCT fundingrate) > 1 AS revised
    FROM funding_rates GROUP BY ALL
) USING (symbol, timestamp)
