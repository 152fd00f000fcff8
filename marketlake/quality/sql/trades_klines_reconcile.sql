-- uses: usable_trades, stored_bars
SELECT asset_type, symbol, date, count(*) AS n_trades, sum(size) AS trade_volume, freq IS NOT NULL AS has_bar,
       CASE WHEN isfinite(volume) AND volume > 0 THEN sum(size) / volume END AS coverage,
       CASE WHEN isfinite(high) AND isfinite(low) THEN count(*) FILTER (price > high OR price < low) END AS n_outside
FROM usable_trades LEFT JOIN (FROM stored_bars WHERE freq = '1d' AND on_grid) USING (asset_type, symbol, date)
GROUP BY asset_type, symbol, date, freq, volume, high, low
