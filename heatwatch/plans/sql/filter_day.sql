SELECT * FROM ({star}) s WHERE date_id = DATE '2025-07-15'
