-- uses: stored_bars
SELECT * FROM (
    SELECT asset_type, freq, symbol, timestamp, unnest([
        CASE WHEN width IS NULL THEN 'bad_freq' END,
        CASE WHEN NOT on_grid THEN 'off_grid' END,
        CASE WHEN NOT complete THEN 'missing_value' END,
        CASE WHEN complete AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) THEN 'bad_price' END,
        CASE WHEN complete AND (high < open OR high < close OR high < low OR low > open OR low > close)
            THEN 'bad_range' END,
        CASE WHEN complete AND (volume < 0 OR turnover < 0) THEN 'negative_amount' END
    ]) AS rule
    FROM stored_bars
)
WHERE rule IS NOT NULL
