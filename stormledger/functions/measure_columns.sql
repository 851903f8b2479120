-- An aggregate that turns rows of measure and value back into a struct of the six measures.
{
    'temperature_c': max(value) FILTER (measure = 'temperature_c'),
    'windspeed_kph': max(value) FILTER (measure = 'windspeed_kph'),
    'precip_mm': max(value) FILTER (measure = 'precip_mm'),
    'apparent_temp_c': max(value) FILTER (measure = 'apparent_temp_c'),
    'humidity_pct': max(value) FILTER (measure = 'humidity_pct'),
    'pressure_hpa': max(value) FILTER (measure = 'pressure_hpa')
}
