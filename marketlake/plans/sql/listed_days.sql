-- uses: instrument_catalog
SELECT *, id AS symbol, unnest(generate_series(start_date::DATE, end_date::DATE, INTERVAL 1 DAY))::DATE AS date
FROM instrument_catalog
WHERE start_date <= end_date
