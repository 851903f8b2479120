-- Why each response can or cannot be loaded.
SELECT response_id, feed_id, polled_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN document IS NULL THEN 'malformed'
            WHEN features IS NULL AND list_contains(json_keys(document), 'error') THEN 'service_error'
            WHEN coalesce(len(features), 0) = 0 THEN 'empty'
            WHEN list_has_all(sent, ['StartDate', 'EstimatedRestoreDate', 'ImpactedCustomers']) THEN 'ok'
            ELSE 'missing_required' END AS verdict,
       coalesce(len(features), 0) AS features, deliveries,
       date_diff('second', polled_at, landed_at) AS delay_seconds
FROM {{feed_documents}} LEFT JOIN {{sent_attributes}} USING (response_id)
