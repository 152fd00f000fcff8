SELECT export_id, symbol, if(url IS NULL, 'failed', 'ok') AS status, url,
       regexp_extract(regexp_replace(regexp_replace(url, '[?#].*', '', 's'), '^\w+://[^/]*', ''),
           '[^/]*$') AS file_name,
       CASE WHEN url IS NULL THEN answer ->> 'ret_msg' END AS message
FROM (
    SELECT *, if(json_valid(reply), reply, '{}') AS answer,
           CASE WHEN (answer -> 'ret_code')::VARCHAR = '0' THEN nullif(answer ->> '$.result.downloadUrl', '') END AS url
    FROM funding_exports
)
