SELECT location_name, latitude, longtitude FROM location_dimension
WHERE location_name = {busiest_name}
ORDER BY location_id NULLS LAST, latitude NULLS LAST, longtitude NULLS LAST LIMIT 1
