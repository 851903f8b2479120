-- The hourly series of each county.
WITH pairs AS {{county_pairs}}
SELECT county, ds, unnest({{measure_columns}}), joined_rows
FROM {{resampled_pairs}}
GROUP BY county, ds, joined_rows
