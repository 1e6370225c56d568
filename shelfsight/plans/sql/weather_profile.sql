{fact}
SELECT min(precpt) AS min_precpt, max(precpt) AS max_precpt,
    min(avg_temperature) AS min_temperature, max(avg_temperature) AS max_temperature,
    min(avg_humidity) AS min_humidity, max(avg_humidity) AS max_humidity,
    min(avg_wind_level) AS min_wind, max(avg_wind_level) AS max_wind,
    count(*) FILTER (WHERE precpt < 0) AS negative_rain,
    count(*) FILTER (WHERE avg_wind_level < 0) AS negative_wind,
    count(*) FILTER (WHERE avg_humidity < 0 OR avg_humidity > 100) AS humidity_out_of_range
FROM fact
