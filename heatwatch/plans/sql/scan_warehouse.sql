SELECT id, location_id, temperature, humidity, feels_like_temperature, date_id, time_id, warning_level
FROM weather_data
