-- The newest revisions with non-finite measures as null.
SELECT latitude, longitude, observed_at, reading_id,
       if(isfinite(COLUMNS('_(c|kph|mm|pct|hpa)$')), COLUMNS('_(c|kph|mm|pct|hpa)$'), NULL) AS "\0"
FROM {{newest_revisions}}
