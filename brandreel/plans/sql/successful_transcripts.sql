SELECT stage, file_path, file_name, payload ->> 'text' AS transcript, stamp AS transcribed_at
FROM answers WHERE analysis = 'transcription' AND error IS NULL
