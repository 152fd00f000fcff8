-- uses: judged_archives
SELECT archive_id, n_rows, sum(size) AS volume, min(event_time) AS first_time, max(event_time) AS last_time
FROM judged_archives
LEFT JOIN (
    SELECT archive_id, try_cast(fields[4] AS DOUBLE) AS size,
           round(if(asset_type = 'spot', try_cast(fields[2] AS DOUBLE) * 1e3, try_cast(fields[1] AS DOUBLE) * 1e6))
               AS micros,
           CASE WHEN micros >= 946684800e6 AND micros < 4102444800e6
                THEN make_timestamp(micros::BIGINT) END AS event_time
    FROM archive_lines
) USING (archive_id)
WHERE sound
GROUP BY ALL
