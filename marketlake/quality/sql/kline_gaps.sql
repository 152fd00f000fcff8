-- uses: stored_bars
SELECT asset_type, freq, symbol, gap_start, gap_end, len(range(gap_start, gap_end, width)) AS n_missing
FROM (
    SELECT *, timestamp + width AS gap_start,
           lead(timestamp) OVER (PARTITION BY asset_type, freq, symbol ORDER BY timestamp) AS gap_end
    FROM stored_bars WHERE on_grid
)
WHERE gap_start < gap_end
