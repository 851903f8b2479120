-- Each outage's zone, and its county repaired from that zone.
SELECT objectid, latitude, longitude, outage.county, zone_id,
       CASE WHEN area.county IS NOT NULL AND (outage.county IS NULL OR outage.county IN ('', 'Unknown'))
            THEN area.county ELSE outage.county END AS resolved_county
FROM {{zoned_outages}} outage LEFT JOIN postal_zones area USING (zone_id)
