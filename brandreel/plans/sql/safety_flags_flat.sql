SELECT file_path, (place - 1)::INTEGER AS position,
       item ->> 'flag_type' AS flag_type,
       item ->> 'severity' AS severity,
       item ->> 'description' AS description,
       item ->> 'timestamp_approx' AS timestamp_approx,
       payload ->> 'approval_recommendation' AS approval_recommendation,
       payload ->> '$.required_edits[*]' AS required_edits,
       stamp AS analyzed_at
FROM answers, unnest(json_extract(payload, '$.safety_flags[*]')) WITH ORDINALITY AS e(item, place)
WHERE analysis = 'compliance'
