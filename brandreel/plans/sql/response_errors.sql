SELECT analysis, stage, file_path, error, stamp AS stamped_at,
       EXISTS (SELECT 1 FROM media_catalog AS c
               WHERE c.stage = answers.stage AND c.file_path = answers.file_path) AS cataloged
FROM answers WHERE error IS NOT NULL
