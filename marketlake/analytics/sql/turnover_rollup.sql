-- uses: usable_trades, instrument_catalog
SELECT (3 - grouping(base) - grouping(month))::INT AS level, asset_type, quote, coalesce(base, 'ALL') AS base,
       coalesce(month, 'ALL') AS month, count(DISTINCT symbol) AS n_symbols, count(*) AS n_trades,
       sum(if(category = 'inverse', size, price * size)) AS turnover
FROM (
    SELECT t.*, base, quote, category, strftime(date, '%Y-%m') AS month
    FROM usable_trades AS t JOIN instrument_catalog AS c ON c.asset_type = t.asset_type AND c.id = t.symbol
    WHERE base IS NOT NULL AND quote IS NOT NULL
)
GROUP BY asset_type, quote, ROLLUP (base, month)
