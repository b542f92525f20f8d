WITH files AS (
    SELECT stage, file_path, make_timestamp(epoch_us(min(ingested_at)))::DATE AS ingest_day
    FROM media_catalog GROUP BY 1, 2
), runs AS (
    SELECT analysis, stage, file_path, count(*) AS total, bool_or(error IS NULL) AS fine
    FROM answers WHERE analysis != 'mentions' GROUP BY 1, 2, 3
), concerned AS (
    SELECT analysis, stage, file_path FROM runs
    UNION
    SELECT analysis, stage, file_path
    FROM files
    JOIN (VALUES ('sentiment', 'video'), ('trend', 'video'), ('compliance', 'video'),
                 ('moderation', 'video'), ('transcription', 'video'), ('transcription', 'audio')
         ) AS due(analysis, stage) USING (stage)
)
SELECT analysis, stage, ingest_day,
       count(*) FILTER (fine) AS succeeded, count(*) FILTER (NOT fine) AS failed,
       count(*) FILTER (fine IS NULL) AS pending, coalesce(sum(total - 1), 0)::BIGINT AS extra_rows
FROM concerned
LEFT JOIN runs USING (analysis, stage, file_path)
LEFT JOIN files USING (stage, file_path)
GROUP BY 1, 2, 3
