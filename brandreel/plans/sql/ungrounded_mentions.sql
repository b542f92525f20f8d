SELECT stage, file_path, position, brand,
       coalesce(bool_or(brand != '' AND contains(text, brand)), false) AS brand_found,
       coalesce(bool_or(context != '' AND contains(text, context)), false) AS context_found
FROM (SELECT stage, file_path, (place - 1)::INTEGER AS position,
             lower(trim(item ->> 'brand_name', ' ')) AS brand,
             lower(trim(item ->> 'mention_context', ' ')) AS context
      FROM latest,
           unnest(json_extract(payload, '$.brand_mentions[*]')) WITH ORDINALITY AS e(item, place)
      WHERE analysis = 'mentions')
JOIN (SELECT stage, file_path, lower(payload ->> 'text') AS text
      FROM answers WHERE analysis = 'transcription' AND text IS NOT NULL) USING (stage, file_path)
GROUP BY stage, file_path, position, brand
HAVING NOT (brand_found AND context_found)
