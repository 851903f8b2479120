-- Whether each risk rule fires on a row whose measures have no NaN.
{
    'wind': (windspeed_kph > 35) IS TRUE,
    'precip': (precip_mm > 0.5) IS TRUE,
    'temperature': (temperature_c NOT BETWEEN 0 AND 30) IS TRUE,
    'humidity': (humidity_pct NOT BETWEEN 30 AND 70) IS TRUE,
    'pressure': (pressure_hpa NOT BETWEEN 1000 AND 1010) IS TRUE
}
