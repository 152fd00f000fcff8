-- uses: page_records
SELECT asset_type, symbol, freq, period_start, as_of, page_no, pos, r[1]::BIGINT AS start_ms,
       r[2]::DOUBLE AS open, r[3]::DOUBLE AS high, r[4]::DOUBLE AS low, r[5]::DOUBLE AS close,
       r[6]::DOUBLE AS volume, r[7]::DOUBLE AS turnover,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN start < month_start OR start >= month_end THEN 'out_of_range'
            WHEN row_number() OVER (PARTITION BY asset_type, symbol, freq, period_start, as_of, well_formed, start
                                    ORDER BY page_no, pos) > 1 THEN 'duplicate'
            ELSE 'kept' END AS fate
FROM (SELECT *, CASE WHEN well_formed THEN record END AS r FROM page_records)
