SELECT stage, to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (action = 'INSERT') AS inserts,
       count(*) FILTER (action = 'DELETE') AS deletes,
       coalesce(sum(size) FILTER (action = 'INSERT'), 0)::BIGINT AS inserted_bytes,
       count(*) FILTER (action = 'INSERT' AND size > 104857600) AS oversized
FROM (SELECT DISTINCT * FROM stage_changes WHERE action IN ('INSERT', 'DELETE'))
GROUP BY 1, 2
