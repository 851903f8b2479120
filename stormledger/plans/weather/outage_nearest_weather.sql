-- Each outage's nearest complete reading, from among all readings of the three hours before it.
WITH outages AS MATERIALIZED {{placed_outages}}, hours AS (
    SELECT *, unnest(generate_series(start_hour - INTERVAL 3 HOUR, start_hour, INTERVAL 1 HOUR)) AS observed_at
    FROM outages WHERE isfinite(latitude) AND isfinite(longitude)
), candidates AS (
    SELECT outage_number, r.*,
           round(2 * 6378137 * asin(sqrt(least(1, abs(
               sin(radians(r.latitude - o.latitude) / 2) ** 2
               + cos(radians(o.latitude)) * cos(radians(r.latitude)) * sin(radians(r.longitude - o.longitude) / 2) ** 2
           )))))::BIGINT AS distance_m
    FROM hours o JOIN {{readings}} r USING (observed_at)
    WHERE observed_at >= start_time - INTERVAL 3 HOUR AND COLUMNS('_(c|kph|mm|pct|hpa)$') IS NOT NULL
), nearest AS (
    SELECT * FROM candidates WHERE distance_m <= 40000
    QUALIFY row_number() OVER (PARTITION BY outage_number ORDER BY distance_m, observed_at DESC, reading_id) = 1
)
SELECT objectid, start_time, reading_id, observed_at, distance_m, COLUMNS('_(c|kph|mm|pct|hpa)$')
FROM outages LEFT JOIN nearest USING (outage_number)
