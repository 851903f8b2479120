-- However it is batched, the stream leaves what the batch job leaves.
SELECT * FROM {{outage_ingest_job}}
