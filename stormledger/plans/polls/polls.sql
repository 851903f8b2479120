-- The polls that took place, each with the one before and the one after it.
SELECT polled_at, lag(polled_at) OVER (ORDER BY polled_at) AS previous_poll,
       lead(polled_at) OVER (ORDER BY polled_at) AS next_poll
FROM (SELECT DISTINCT polled_at FROM outage_features)
