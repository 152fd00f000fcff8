-- uses: all_trades
WITH versions AS (
    SELECT asset_type, symbol, sum(n)::BIGINT AS n_distinct, count(id) FILTER (n > 1) AS n_conflicting_ids
    FROM (
        SELECT 'contract' AS asset_type, coalesce(symbol, '') AS symbol, trdmatchid AS id, count(*) AS n
        FROM (SELECT DISTINCT * FROM contract_trades) GROUP BY ALL
        UNION ALL
        SELECT 'spot', symbol, id::VARCHAR, count(*) FROM (SELECT DISTINCT * FROM spot_trades) GROUP BY ALL
    )
    GROUP BY ALL
), flaws AS (
    SELECT asset_type, coalesce(symbol, '') AS symbol, count(*) AS n_rows, count(*) - count(event_time) AS n_no_time,
           count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS n_bad_price,
           count(*) FILTER ((isfinite(size) AND size > 0) IS NOT TRUE) AS n_bad_size,
           count(*) - count(side) AS n_bad_side, count(*) - count(id) - count(trdmatchid) AS n_no_id
    FROM all_trades GROUP BY ALL
)
SELECT flaws.*, n_rows - n_distinct AS n_repeats, n_conflicting_ids FROM flaws JOIN versions USING (asset_type, symbol)
