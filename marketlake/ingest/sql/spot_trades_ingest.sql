-- uses: trade_day_outcomes
SELECT symbol, date, try_cast(fields[1] AS BIGINT) AS id, try_cast(fields[2] AS BIGINT) AS timestamp,
       try_cast(fields[3] AS DOUBLE) AS price, try_cast(fields[4] AS DOUBLE) AS volume, nullif(fields[5], '') AS side,
       CASE WHEN timestamp >= 946684800000 AND timestamp < 4102444800000
           THEN make_timestamp(timestamp * 1000) END AS event_time
FROM trade_day_outcomes JOIN archive_lines USING (asset_type, archive_id)
WHERE asset_type = 'spot' AND status = 'written' AND date >= '2024-02-22'
