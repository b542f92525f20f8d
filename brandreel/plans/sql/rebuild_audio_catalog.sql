SELECT relative_path AS file_path, split_part(relative_path, '/', -1) AS file_name,
       size AS file_size_bytes, last_modified AS ingested_at
FROM stage_files WHERE stage = 'audio'
