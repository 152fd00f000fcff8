-- uses: usable_trades
SELECT *, price > 2 * median_price OR price < median_price / 2 AS outlier
FROM usable_trades
JOIN (
    SELECT asset_type, symbol, date, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM usable_trades GROUP BY ALL
) USING (asset_type, symbol, date)
