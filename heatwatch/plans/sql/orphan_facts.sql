SELECT * FROM (
  SELECT f.id,
         NOT EXISTS (SELECT 1 FROM location_dimension l WHERE l.location_id = f.location_id) AS location_missing,
         NOT EXISTS (SELECT 1 FROM time_dimension t WHERE t.time_id = f.time_id) AS time_missing,
         NOT EXISTS (SELECT 1 FROM date_dimension d WHERE d.date_id = f.date_id) AS date_missing,
         NOT EXISTS (SELECT 1 FROM warning_dimension w WHERE w.warning_level = f.warning_level) AS warning_missing
  FROM weather_data f) o
WHERE location_missing OR time_missing OR date_missing OR warning_missing
