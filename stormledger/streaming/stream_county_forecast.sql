-- Once all weather has arrived, the live forecast is the daily one.
SELECT * FROM {{county_forecast_job}}
