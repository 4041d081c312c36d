SELECT * FROM ({star}) s WHERE location_name = {busiest_name} ORDER BY id
