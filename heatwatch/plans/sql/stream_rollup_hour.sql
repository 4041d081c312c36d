SELECT location_name, date_id, hour,
       avg(temperature) AS temperature, avg(feels_like_temperature) AS feels_like_temperature,
       avg(humidity) AS humidity
FROM ({star}) s WHERE {complete}
GROUP BY location_name, date_id, hour
