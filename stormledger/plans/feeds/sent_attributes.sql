-- The attribute names that any feature of a response has.
SELECT response_id, list_distinct(flatten(list(coalesce(json_keys(feature, '$.attributes'), [])))) AS sent
FROM {{feed_features}}
GROUP BY response_id
