SELECT location_name, warning_level, warning_text
FROM ({star}) s WHERE location_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY id DESC) = 1
