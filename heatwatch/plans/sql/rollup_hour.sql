SELECT location_name, hour,
       avg(temperature) AS temperature, avg(feels_like_temperature) AS feels_like_temperature,
       avg(humidity) AS humidity
FROM ({star}) s WHERE date_id = DATE '2025-07-15' AND {complete}
GROUP BY location_name, hour ORDER BY location_name, hour
