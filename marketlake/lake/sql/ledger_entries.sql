SELECT * REPLACE (make_timestamp(epoch_us(as_of)) AS as_of),
       status IN ('written', 'empty') AS stored, status IN ('missing', 'failed') AS unsuccessful
FROM ingest_ledger
