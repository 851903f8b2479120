-- The stored outages after the batch, less its ambiguous rows, is applied.
WITH records AS (SELECT * FROM {{staged_batch}} WHERE stored_rows = 0 OR batch_rows = 1)
SELECT * FROM {{upserted_outages}}
