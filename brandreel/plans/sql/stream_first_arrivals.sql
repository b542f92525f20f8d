SELECT stage, relative_path AS file_path, split_part(relative_path, '/', -1) AS file_name,
       arg_min(size, change_id) AS file_size_bytes,
       arg_min(last_modified, change_id) AS ingested_at,
       count(DISTINCT change_id) AS uploads
FROM stage_changes WHERE action = 'INSERT' GROUP BY stage, relative_path
