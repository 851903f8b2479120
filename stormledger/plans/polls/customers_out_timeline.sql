-- Outages and customers of every county at every poll.
WITH seen AS (
    SELECT coalesce(county, 'Unknown') AS county, polled_at, customers FROM {{sightings}}
), grid AS (
    SELECT county, unnest((SELECT list(DISTINCT polled_at) FROM outage_features)) AS polled_at
    FROM (SELECT DISTINCT county FROM seen)
), curve AS (
    SELECT county, polled_at, count(customers) AS outages, coalesce(sum(customers), 0)::BIGINT AS customers
    FROM grid LEFT JOIN seen USING (county, polled_at) GROUP BY ALL
)
SELECT *, customers - lag(customers) OVER (PARTITION BY county ORDER BY polled_at) AS customers_change FROM curve
