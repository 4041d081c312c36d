SELECT location_name, id, temperature, feels_like_temperature,
       CASE WHEN CAST(humidity AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(trunc(humidity) AS INTEGER) END AS humidity,
       warning_level, warning_text, date_id, time_id
FROM ({star}) s WHERE location_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY id DESC) = 1
