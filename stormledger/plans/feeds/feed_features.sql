-- Each feature of each document, as JSON.
SELECT response_id, feed_id, polled_at, unnest(features) AS feature,
       (generate_subscripts(features, 1) - 1)::INT AS feature_index
FROM {{feed_documents}}
