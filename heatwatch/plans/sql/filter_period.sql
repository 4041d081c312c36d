SELECT * FROM ({star}) s WHERE date_id BETWEEN DATE '2024-11-15' AND DATE '2025-01-15'
