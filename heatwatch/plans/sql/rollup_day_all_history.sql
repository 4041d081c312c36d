SELECT * FROM (
  SELECT location_name, year, month, day, concat(year, '-', month, '-', day) AS label,
         avg(CASE WHEN CAST(temperature AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature END) AS temperature,
         avg(CASE WHEN CAST(feels_like_temperature AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE feels_like_temperature END) AS feels_like_temperature,
         avg(CASE WHEN CAST(humidity AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE humidity END) AS humidity
  FROM ({star}) s WHERE location_name IS NOT NULL
  GROUP BY location_name, year, month, day) r
WHERE temperature IS NOT NULL AND feels_like_temperature IS NOT NULL AND humidity IS NOT NULL
ORDER BY location_name, year, month, day
