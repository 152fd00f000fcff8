WITH documents AS (
    SELECT doc_id, asset_type,
           CASE WHEN json_type(doc, '$.datasets.symbols') = 'ARRAY' THEN doc -> '$.datasets.symbols[*]' END AS entries
    FROM (SELECT *, if(json_valid(payload), payload, '{}') AS doc FROM catalog_docs)
    WHERE asset_type IN ('spot', 'contract')
), entries AS (
    SELECT doc_id, pos::INT AS pos, asset_type, entry ->> 'id' AS id, entry ->> 'type' AS type,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
                 THEN try_cast(t[:19] AS TIMESTAMP) END
            FOR t IN [entry ->> 'availableSince', entry ->> 'availableTo']] AS times,
           CASE WHEN pos < if(asset_type = 'spot', 1, 2) THEN 'leading'
                WHEN id IS NULL OR times[1] IS NULL OR times[2] IS NULL THEN 'rejected' END AS flaw
    FROM (SELECT doc_id, asset_type, generate_subscripts(entries, 1) - 1 AS pos, unnest(entries) AS entry
        FROM documents)
)
SELECT doc_id, pos, asset_type, id, type, times[1] AS available_since, times[2] AS available_to,
       coalesce(flaw, if(row_number() OVER (PARTITION BY asset_type, id, flaw ORDER BY doc_id DESC, pos DESC) = 1,
                         'kept', 'superseded')) AS fate
FROM entries
UNION ALL
SELECT doc_id, -1, asset_type, NULL, NULL, NULL, NULL, 'unreadable' FROM documents WHERE entries IS NULL
