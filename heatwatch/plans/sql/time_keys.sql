SELECT DISTINCT source_partition, source_offset,
       CAST(timezone('UTC', received_at) AS DATE) AS date_id,
       strftime(timezone('UTC', received_at), '%H:%M:00') AS time_id
FROM raw_messages
