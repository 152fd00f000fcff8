-- uses: listed_pages, page_records
WITH per_page AS (
    SELECT asset_type, symbol, freq, period_start, as_of, page_no, max(start) AS largest,
           count(DISTINCT start) FILTER (start >= month_start AND start < month_end AND page_no = first_page) AS n_new
    FROM (SELECT *, min(page_no) OVER (PARTITION BY asset_type, symbol, freq, period_start, as_of, start) AS first_page
          FROM page_records)
    GROUP BY ALL
)
SELECT asset_type, symbol, freq, period_start, as_of, page_no,
       coalesce(lag(largest IGNORE NULLS) OVER (
           PARTITION BY asset_type, symbol, freq, period_start, as_of ORDER BY page_no) + 1, month_start) AS cursor_ms,
       len(records) AS n_records, coalesce(n_new, 0) AS n_new, largest + 1 AS next_cursor,
       CASE WHEN records IS NULL THEN 'no_list' WHEN len(records) = 0 THEN 'empty'
            WHEN coalesce(n_new, 0) = 0 THEN 'no_new' WHEN largest < cursor_ms THEN 'behind'
            WHEN largest + 1 >= month_end THEN 'month_end' END AS stop_reason
FROM listed_pages LEFT JOIN per_page USING (asset_type, symbol, freq, period_start, as_of, page_no)
