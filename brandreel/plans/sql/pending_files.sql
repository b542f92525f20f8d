SELECT analysis, stage, file_path, count(*) AS catalog_rows, min(ingested_at) AS waiting_since
FROM media_catalog
JOIN (VALUES ('sentiment', 'video'), ('trend', 'video'), ('compliance', 'video'),
             ('moderation', 'video'), ('transcription', 'video'), ('transcription', 'audio')
     ) AS due(analysis, stage) USING (stage)
ANTI JOIN stored USING (analysis, stage, file_path)
GROUP BY analysis, stage, file_path
