SELECT symbol, make_timestamp(epoch_us(timestamp)) AS timestamp, fundingrate, make_timestamp(epoch_us(as_of)) AS as_of
FROM funding_rates
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY as_of DESC, fundingrate DESC NULLS LAST) = 1
