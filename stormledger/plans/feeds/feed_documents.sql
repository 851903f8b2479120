-- Each response once; a status-200 body that is a JSON object is its document.
WITH documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
                   THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
    FROM (SELECT *, count(*) AS deliveries FROM outage_responses GROUP BY ALL)
)
SELECT *, CASE WHEN json_type(document, '$.features') = 'ARRAY'
               THEN json_extract(document, '$.features[*]') END AS features
FROM documents
