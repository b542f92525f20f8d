SELECT stage, file_path,
       CASE WHEN count(ingested_at) = 0 THEN 'missed'
            WHEN count(size) = 0 THEN 'deleted'
            WHEN bool_or(size = file_size_bytes AND last_modified = ingested_at) THEN 'current'
            ELSE 'changed' END AS status,
       count(ingested_at) AS catalog_rows, max(size) AS listed_size
FROM (SELECT *, relative_path AS file_path FROM stage_files)
FULL JOIN media_catalog USING (stage, file_path)
GROUP BY 1, 2
