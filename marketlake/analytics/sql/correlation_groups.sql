-- uses: return_correlations
WITH RECURSIVE links AS (
    SELECT * FROM return_correlations WHERE correlation >= 0.8
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM daily_returns WHERE asset_type = 'contract'
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = member
)
SELECT symbol, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, coalesce(n_links, 0) AS n_links
FROM (SELECT symbol, min(member) AS group_id FROM reach GROUP BY ALL)
LEFT JOIN (SELECT symbol, count(*) AS n_links FROM links GROUP BY ALL) USING (symbol)
