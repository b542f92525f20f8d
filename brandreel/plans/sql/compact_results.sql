SELECT analysis, stage, file_path, document, stamp AS stamped_at,
       count(*) OVER (PARTITION BY analysis, stage, file_path) - 1 AS dropped_rows
FROM answers
QUALIFY row_number() OVER (
    PARTITION BY analysis, stage, file_path
    ORDER BY payload IS NULL OR error IS NOT NULL, stamp DESC, document DESC NULLS LAST) = 1
