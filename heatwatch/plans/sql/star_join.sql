-- Facts joined to the four dimensions: the eighteen history columns.
SELECT f.id, f.temperature, f.humidity, f.feels_like_temperature,
       l.location_name, l.latitude, l.longtitude,
       f.date_id, d.year, d.month, d.day, d.month_name, d.day_name,
       f.time_id, t.hour, t.minute, f.warning_level, w.warning_text
FROM weather_data f
JOIN location_dimension l ON f.location_id = l.location_id
JOIN time_dimension t ON f.time_id = t.time_id
JOIN date_dimension d ON f.date_id = d.date_id
JOIN warning_dimension w ON f.warning_level = w.warning_level
