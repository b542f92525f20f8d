WITH moments AS (
    SELECT file_path, (place - 1)::INTEGER AS position,
           item ->> 'category' AS category, item ->> 'severity' AS severity,
           trim(item ->> 'timestamp_approx', ' ') AS clock,
           try_cast(string_split(clock, ':') AS BIGINT[]) AS parts,
           if(regexp_full_match(clock, '[0-9]{1,3}:[0-5][0-9](:[0-5][0-9])?'),
              parts[-1] + 60 * parts[-2] + 3600 * coalesce(parts[-3], 0), NULL) AS offset_s,
           regexp_extract(file_path, '^(.*/|)chunks/([^/]+)_chunk_([0-9]{3,9})\.mp4$',
                          ['folder', 'stem', 'number']) AS chunk,
           if(chunk['stem'] = '', file_path, chunk['folder'] || chunk['stem'] || '.mp4')
               AS source_path
    FROM latest,
         unnest(json_extract(payload, '$.flagged_moments[*]')) WITH ORDINALITY AS e(item, place)
    WHERE analysis = 'moderation'
)
SELECT moments.file_path, position, category, severity, offset_s, source_path,
       CASE WHEN chunk.stem = '' THEN offset_s
            WHEN file_size_bytes > 0 AND duration_s > 0 AND isfinite(duration_s)
            THEN offset_s + chunk.number::BIGINT * 99614720 * duration_s / file_size_bytes
       END AS source_offset_s
FROM moments LEFT JOIN probed_media ON probed_media.file_path = source_path
