-- The unplanned outages on the globe, with their map blocks.
SELECT *, floor(16 * longitude)::INT AS block_x, floor(16 * latitude)::INT AS block_y
FROM {{unplanned_outages}}
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
