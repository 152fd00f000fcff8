-- uses: stored_bars
SELECT asset_type, symbol, timestamp, date, close FROM stored_bars WHERE freq = '1d' AND isfinite(close) AND close > 0
