SELECT analysis, stage, file_path, last_run_at, count(*) AS newer_versions,
       min(ingested_at) AS stale_since
FROM (SELECT analysis, stage, file_path, max(stamp) AS last_run_at
      FROM stored WHERE analysis != 'mentions' GROUP BY 1, 2, 3)
JOIN (SELECT stage, file_path, file_size_bytes, ingested_at FROM media_catalog
      UNION
      SELECT stage, relative_path, size, last_modified FROM stage_changes WHERE action = 'INSERT'
     ) USING (stage, file_path)
WHERE ingested_at > last_run_at
GROUP BY 1, 2, 3, 4
