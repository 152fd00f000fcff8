-- The non-empty lines after the header of every delivered archive, with the reason if they are malformed.
SELECT *, CASE
    WHEN len(fields) <> if(asset_type = 'spot', 5, 10) THEN 'field_count'
    WHEN NOT list_bool_and([regexp_full_match(fields[i], '([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)?')
                            FOR i IN if(asset_type = 'spot', [3, 4], [1, 4, 5, 8, 9, 10])])
      OR asset_type = 'spot' AND NOT list_bool_and([
             f = '' OR regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL FOR f IN fields[1:2]])
    THEN 'not_a_number' END AS reason
FROM (
    SELECT archive_id, asset_type, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
           string_split(unnest(lines), ',') AS fields
    FROM (SELECT *, string_split(replace(body, E'\r\n', E'\n'), E'\n') AS lines FROM trade_archives)
    WHERE asset_type IN ('spot', 'contract') AND http_status = 200
)
WHERE line_no > 1 AND line <> ''
