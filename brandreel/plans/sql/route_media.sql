SELECT file_path, audio_codec IS DISTINCT FROM 'opus' AS needs_reencode,
       if(needs_reencode,
          regexp_replace(split_part(file_path, '/', -1), '^(.+?)(\.[^.]+)?$', '\1_opus\2'),
          NULL) AS encoded_name,
       CASE WHEN file_size_bytes > 104857600 THEN 'split' WHEN needs_reencode THEN 'copy'
            ELSE 'skip' END AS action,
       if(action = 'split' AND duration_s > 0 AND isfinite(duration_s),
          99614720 * duration_s / file_size_bytes, NULL) AS chunk_s
FROM probed_media
