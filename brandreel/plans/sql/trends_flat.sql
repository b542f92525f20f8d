SELECT file_path, (place - 1)::INTEGER AS position,
       item ->> 'trend_name' AS trend_name,
       item ->> 'trend_category' AS trend_category,
       item ->> 'confidence' AS confidence,
       item ->> 'evidence' AS evidence,
       stamp AS analyzed_at
FROM answers,
     unnest(json_extract(payload, '$.emerging_trends[*]')) WITH ORDINALITY AS e(item, place)
WHERE analysis = 'trend'
