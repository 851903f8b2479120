-- Each feed's runs of quarter hours without a status-200 answer.
WITH answers AS (
    SELECT feed_id, time_bucket(INTERVAL 15 MINUTE, polled_at) AS slot, bool_or(http_status = 200) AS served
    FROM outage_responses GROUP BY ALL
), schedule AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM answers
), feed_slots AS (
    SELECT feed_id, unnest((SELECT list(slot) FROM schedule)) AS slot FROM (SELECT DISTINCT feed_id FROM answers)
), unserved AS (
    SELECT feed_id, slot, answers.slot IS NOT NULL AS failed,
           epoch(slot) / 900 - row_number() OVER (PARTITION BY feed_id ORDER BY slot) AS run
    FROM feed_slots LEFT JOIN answers USING (feed_id, slot)
    WHERE served IS NOT TRUE
)
SELECT feed_id, min(slot) AS gap_start, max(slot) AS gap_end, count(*) AS slots,
       count(*) FILTER (failed) AS failed_slots, max(slot) = (SELECT max(slot) FROM schedule) AS ongoing
FROM unserved
GROUP BY feed_id, run
