SELECT location_name, year, month, concat(year, '-', month) AS label,
       avg(temperature) AS temperature, avg(feels_like_temperature) AS feels_like_temperature,
       avg(humidity) AS humidity
FROM ({star}) s WHERE {complete}
GROUP BY location_name, year, month
