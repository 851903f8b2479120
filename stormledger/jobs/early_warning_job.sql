-- Per noon run and county: the zones whose grid point the newest outlook by then flags in the next 24 hours.
WITH runs AS (
    SELECT DISTINCT issued_at::DATE + INTERVAL 12 HOURS AS run_at FROM weather_outlooks
), newest AS (
    SELECT run_at, latitude, longitude, ds, {{at_risk}} AS is_flagged
    FROM {{outlook_entries}} JOIN runs
      ON issued_at <= run_at AND ds BETWEEN run_at + INTERVAL 1 HOUR AND run_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY run_at, latitude, longitude, ds ORDER BY issued_at DESC, outlook_id DESC, i DESC) = 1
), areas AS (
    SELECT zone_id, county, coalesce(customers_served, 0) AS customers,
           floor((list_min(ys) + list_max(ys)) / 2 * 4 + 0.5) / 4 AS latitude,
           floor((list_min(xs) + list_max(xs)) / 2 * 4 + 0.5) / 4 AS longitude
    FROM (SELECT *, [v.latitude FOR v IN boundary] AS ys, [v.longitude FOR v IN boundary] AS xs FROM postal_zones)
    WHERE county IS NOT NULL AND len(xs) >= 3 AND len([c FOR c IN xs || ys IF isfinite(c)]) = 2 * len(xs)
), risky AS (
    FROM newest JOIN areas USING (latitude, longitude) WHERE is_flagged
), per_zone AS (
    SELECT run_at, area.county, area.zone_id, customers, count(outage.zone_id) AS past_outages
    FROM (SELECT DISTINCT run_at, county, zone_id, customers FROM risky) area
    LEFT JOIN {{zoned_outages}} outage
      ON outage.zone_id = area.zone_id AND start_time < run_at AND outage_type != 'Planned'
    GROUP BY ALL
), warned AS (
    FROM (SELECT run_at, county, min(ds) AS first_ds, count(DISTINCT ds) AS risk_hours FROM risky GROUP BY ALL)
    JOIN (
        SELECT run_at, county, count(*) AS zones, sum(customers)::BIGINT AS customers,
               sum(past_outages)::BIGINT AS past_outages
        FROM per_zone GROUP BY ALL
    ) USING (run_at, county)
)
SELECT *, NOT EXISTS (FROM warned WHERE county = today.county AND run_at = today.run_at - INTERVAL 1 DAY) AS is_new
FROM warned today
