SELECT hour, avg(temperature) AS temperature, avg(feels_like_temperature) AS feels_like_temperature,
       avg(humidity) AS humidity
FROM ({star}) s
WHERE location_name = {busiest_name} AND date_id = DATE '2025-07-15' AND {complete}
GROUP BY hour ORDER BY hour
