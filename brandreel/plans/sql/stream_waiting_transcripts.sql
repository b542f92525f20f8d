SELECT DISTINCT stage, file_path, 0 AS reminder
FROM answers ANTI JOIN brand_mention_results USING (stage, file_path)
WHERE analysis = 'transcription' AND error IS NULL
