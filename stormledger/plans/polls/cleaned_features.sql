-- The rows of a table called polled, with the cleaned outage columns beside or in place of the raw ones.
SELECT * EXCLUDE (cause, county),
       incidentid AS incident_id,
       coalesce(utilitycompany, 'Unknown') AS utility_company,
       CASE WHEN startdate BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(floor(startdate / 1000)::BIGINT * 1000000) END AS start_time,
       CASE WHEN estimatedrestoredate BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(floor(estimatedrestoredate / 1000)::BIGINT * 1000000) END AS end_time,
       coalesce(cause, 'Unknown') AS cause,
       {{lenient_customers}} AS customers_affected,
       coalesce(county, 'Unknown') AS county,
       coalesce(outagestatus, 'Unknown') AS status,
       outagetype AS outage_type,
       CASE WHEN isfinite(easting) AND isfinite(northing) THEN degrees(atan(sinh(northing / 6378137))) END AS latitude,
       CASE WHEN isfinite(easting) AND isfinite(northing) THEN degrees(easting / 6378137) END AS longitude
FROM (
    SELECT *, coalesce(nullif(geometry.x, 0), x) AS easting, coalesce(nullif(geometry.y, 0), y) AS northing
    FROM polled
)
