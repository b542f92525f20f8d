SELECT file_path, i::INTEGER AS chunk_index, printf('%s_chunk_%03d.mp4', stem, i) AS chunk_name,
       i * chunk_s AS start_s, if(i = chunks - 1, duration_s, (i + 1) * chunk_s) AS end_s
FROM (SELECT *, (file_size_bytes + 99614719) // 99614720 AS chunks,
             99614720 * duration_s / file_size_bytes AS chunk_s,
             regexp_extract(split_part(file_path, '/', -1), '^(.+?)(\.[^.]+)?$', 1) AS stem
      FROM probed_media
      WHERE file_size_bytes > 104857600 AND duration_s > 0 AND isfinite(duration_s)),
     unnest(range(chunks)) AS indexes(i)
