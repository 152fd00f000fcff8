-- uses: trade_day_outcomes
SELECT o.symbol AS file_symbol, date, try_cast(fields[1] AS DOUBLE) AS timestamp, nullif(fields[2], '') AS symbol,
       nullif(fields[3], '') AS side, try_cast(fields[4] AS DOUBLE) AS size, try_cast(fields[5] AS DOUBLE) AS price,
       nullif(fields[6], '') AS tickdirection, nullif(fields[7], '') AS trdmatchid,
       try_cast(fields[8] AS DOUBLE) AS grossvalue, try_cast(fields[9] AS DOUBLE) AS homenotional,
       try_cast(fields[10] AS DOUBLE) AS foreignnotional,
       CASE WHEN round(timestamp * 1e6) >= 946684800e6 AND round(timestamp * 1e6) < 4102444800e6
            THEN make_timestamp(round(timestamp * 1e6)::BIGINT) END AS event_time
FROM trade_day_outcomes AS o JOIN archive_lines USING (asset_type, archive_id)
WHERE asset_type = 'contract' AND status = 'written' AND date >= '2024-02-22'
