SELECT file_path, chunks, len(chunks) AS n_chunks,
       if(file_size_bytes > 104857600, 99614720, file_size_bytes) / 1048576 AS max_chunk_mb
FROM (SELECT *,
             CASE WHEN file_size_bytes > 104857600 AND duration_s > 0 AND isfinite(duration_s)
                  THEN list_sort([printf('%s_chunk_%03d.mp4', stem, i)
                                  FOR i IN range((file_size_bytes + 99614719) // 99614720)])
                  WHEN file_size_bytes <= 104857600 AND audio_codec IS DISTINCT FROM 'opus'
                  THEN [name] END AS chunks
      FROM (SELECT *, split_part(file_path, '/', -1) AS name,
                   regexp_extract(name, '^(.+?)(\.[^.]+)?$', 1) AS stem
            FROM probed_media))
WHERE chunks IS NOT NULL
