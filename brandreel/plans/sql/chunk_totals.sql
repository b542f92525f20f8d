SELECT count(outputs) AS files, coalesce(sum(outputs), 0)::BIGINT AS chunks
FROM (SELECT CASE WHEN file_size_bytes > 104857600 AND duration_s > 0 AND isfinite(duration_s)
                  THEN (file_size_bytes + 99614719) // 99614720
                  WHEN file_size_bytes <= 104857600 AND audio_codec IS DISTINCT FROM 'opus'
                  THEN 1 END AS outputs
      FROM probed_media)
