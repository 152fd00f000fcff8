-- uses: daily_closes, instrument_catalog
WITH RECURSIVE links AS (
    SELECT date, symbol, unnest([base, quote]) AS currency, unnest([quote, base]) AS other,
           unnest([close, 1 / close]) AS factor
    FROM daily_closes AS b JOIN instrument_catalog AS c ON c.asset_type = b.asset_type AND c.id = b.symbol
    WHERE b.asset_type = 'spot' AND timestamp = date AND base <> '' AND quote IS NOT NULL
), reached (date, currency, hops, via_symbol, usdt_rate) USING KEY (date, currency) AS (
    SELECT DISTINCT date, currency, 0, NULL::VARCHAR, 1::DOUBLE FROM links WHERE currency = 'USDT'
    UNION ALL
    SELECT l.date, l.currency, min(r.hops) + 1, min(symbol), arg_min(r.usdt_rate * factor, symbol)
    FROM links AS l JOIN reached AS r ON r.date = l.date AND r.currency = l.other
    ANTI JOIN recurring.reached AS known ON known.date = l.date AND known.currency = l.currency
    GROUP BY l.date, l.currency
)
SELECT * FROM (SELECT DISTINCT date, currency FROM links) LEFT JOIN reached USING (date, currency)
