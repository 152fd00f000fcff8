-- uses: listed_pages, page_records
SELECT asset_type, symbol, freq, period_start, as_of, bool_and(sound) AS sound
FROM (
    SELECT *, records IS NOT NULL AS sound FROM listed_pages
    UNION ALL BY NAME
    SELECT *, well_formed AS sound FROM page_records
)
GROUP BY ALL
