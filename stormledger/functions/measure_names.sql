-- The names of the six measures.
SELECT unnest(['temperature_c', 'windspeed_kph', 'precip_mm', 'apparent_temp_c', 'humidity_pct', 'pressure_hpa'])
           AS measure
