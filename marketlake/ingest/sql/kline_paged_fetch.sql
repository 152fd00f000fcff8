-- uses: stored_bars
WITH months AS (
    SELECT *, sum(n_bars) OVER (PARTITION BY asset_type, freq, symbol ORDER BY period_start DESC)::BIGINT AS n_ahead
    FROM (
        SELECT asset_type, freq, symbol, date_trunc('month', timestamp)::DATE AS period_start, count(*) AS n_bars,
               list(epoch_us(timestamp) // 1000 ORDER BY timestamp) AS starts
        FROM stored_bars GROUP BY ALL
    )
), pages AS (
    SELECT *, epoch_ms(period_start + INTERVAL 1 MONTH) AS month_end, unnest(range(n_bars // 1000 + 1))::INT AS page_no
    FROM months
)
SELECT asset_type, freq, symbol, period_start, page_no,
       if(page_no = 0, epoch_ms(period_start), starts[page_no * 1000] + 1) AS cursor_ms,
       least(1000, n_ahead - page_no * 1000) AS n_records, least(1000, n_bars - page_no * 1000) AS n_new,
       CASE WHEN n_records = 0 THEN 'empty' WHEN n_new = 0 THEN 'no_new'
            WHEN n_records > n_new OR starts[page_no * 1000 + n_new] + 1 = month_end THEN 'month_end' END AS stop_reason
FROM pages
WHERE cursor_ms < month_end
UNION ALL
-- A series that ends on a short page takes one more request to find that out.
SELECT asset_type, freq, symbol, period_start, page_no + 1, starts[-1] + 1, 0, 0, 'empty'
FROM pages
WHERE n_ahead = n_bars AND n_bars % 1000 > 0 AND page_no = n_bars // 1000 AND starts[-1] + 1 < month_end
