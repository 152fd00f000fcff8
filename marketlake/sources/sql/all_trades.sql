-- The stored trades of both markets in one layout; event_time is null outside the years 2000 to 2099.
SELECT * EXCLUDE (micros),
       CASE WHEN micros >= 946684800e6 AND micros < 4102444800e6 THEN make_timestamp(micros::BIGINT) END AS event_time,
       event_time::DATE AS date,
       CASE WHEN lower(raw_side) IN ('buy', 'sell') THEN lower(raw_side) END AS side
FROM (
    SELECT 'contract' AS asset_type, symbol, round(timestamp * 1e6) AS micros, trdmatchid, NULL::BIGINT AS id,
           side AS raw_side, price, size, CASE WHEN isfinite(foreignnotional) THEN foreignnotional END AS turnover
    FROM contract_trades
    UNION ALL
    SELECT 'spot', symbol, timestamp * 1e3, NULL, id, side, price, volume, price * volume FROM spot_trades
)
