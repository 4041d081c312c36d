WITH names AS (
  SELECT location_name, latitude, longtitude FROM location_dimension WHERE location_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_name
    ORDER BY location_id NULLS LAST, latitude NULLS LAST, longtitude NULLS LAST) = 1),
now AS (
  SELECT location_name, temperature, feels_like_temperature,
         CASE WHEN CAST(humidity AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(trunc(humidity) AS INTEGER) END AS humidity,
         warning_text
  FROM ({star}) s WHERE location_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY id DESC) = 1)
SELECT n.location_name, n.latitude, n.longtitude, c.temperature, c.feels_like_temperature,
       c.humidity, c.warning_text
FROM names n LEFT JOIN now c ON n.location_name = c.location_name
