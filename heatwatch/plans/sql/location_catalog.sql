SELECT location_name, latitude, longtitude FROM location_dimension
