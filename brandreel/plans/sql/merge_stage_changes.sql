WITH deciding AS (
    SELECT * FROM stage_changes WHERE action IN ('INSERT', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY stage, relative_path ORDER BY change_id DESC) = 1
)
SELECT stage, relative_path, size, last_modified, change_id AS last_change_id
FROM deciding WHERE action = 'INSERT'
UNION ALL
SELECT stage, relative_path, size, last_modified, NULL
FROM stage_files ANTI JOIN deciding USING (stage, relative_path)
