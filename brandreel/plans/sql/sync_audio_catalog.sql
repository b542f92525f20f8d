SELECT file_path, file_name, file_size_bytes, ingested_at FROM media_catalog WHERE stage = 'audio'
UNION ALL
SELECT relative_path, split_part(relative_path, '/', -1), size, last_modified
FROM (SELECT DISTINCT * FROM stage_changes WHERE stage = 'audio' AND action = 'INSERT')
