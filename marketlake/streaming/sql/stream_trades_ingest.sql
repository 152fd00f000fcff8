-- uses: archive_summaries
SELECT asset_type, regexp_extract(file_name, '(?s)^(.*?)_?\d{4}-\d\d-\d\d\.csv\.gz$', 1) AS symbol,
       try_cast(file_name[-17:-8] AS DATE) AS date, archive_summaries.*
FROM trade_archives JOIN archive_summaries USING (archive_id)
WHERE symbol <> '' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_type, symbol, date ORDER BY archive_id) = 1
