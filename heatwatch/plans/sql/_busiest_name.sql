(SELECT l.location_name
 FROM location_dimension l
 JOIN (SELECT location_id FROM weather_data WHERE location_id IS NOT NULL
       GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1) b
   ON l.location_id = b.location_id
 ORDER BY l.location_id, l.latitude NULLS LAST, l.longtitude NULLS LAST LIMIT 1)
