SELECT location_name, year, month, day, concat(year, '-', month, '-', day) AS label,
       avg(temperature) AS temperature, avg(feels_like_temperature) AS feels_like_temperature,
       avg(humidity) AS humidity
FROM ({star}) s WHERE date_id BETWEEN DATE '2024-11-15' AND DATE '2025-01-15' AND {complete}
GROUP BY location_name, year, month, day ORDER BY location_name, year, month, day
