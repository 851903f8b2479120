-- The stored outages, each with the least zone whose ring a ray from it crosses an odd number of times.
WITH edges AS (
    SELECT zone_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM postal_zones
    WHERE len(boundary) >= 3
      AND len([v FOR v IN boundary IF isfinite(v.longitude) AND isfinite(v.latitude)]) = len(boundary)
), inside AS (
    SELECT latitude, longitude, zone_id
    FROM (SELECT DISTINCT latitude, longitude FROM outage_data WHERE isfinite(latitude) AND isfinite(longitude))
    JOIN edges ON latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
    WHERE longitude < a.longitude + (b.longitude - a.longitude) * (latitude - a.latitude) / (b.latitude - a.latitude)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT * FROM outage_data
LEFT JOIN (SELECT latitude, longitude, min(zone_id) AS zone_id FROM inside GROUP BY 1, 2) USING (latitude, longitude)
