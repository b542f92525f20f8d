SELECT file_path, NOT list_contains(reasons, 'too_large_to_complete') AS can_complete,
       list_has_all(['too_large_to_complete'], reasons) AS can_transcribe, reasons
FROM (SELECT file_path, [reason FOR reason IN [
          if(file_size_bytes > 104857600, 'too_large_to_complete', NULL),
          if(file_size_bytes > 734003200, 'too_large_to_transcribe', NULL),
          if(regexp_matches(lower(file_path), '\.(mkv|mp4|ogv|webm)$'), NULL, 'container'),
          if(lower(audio_codec) IN ('flac', 'mp3', 'opus', 'vorbis', 'wav'), NULL, 'codec'),
          if(duration_s > 0 AND duration_s <= 7200, NULL, 'duration')
      ] IF reason IS NOT NULL] AS reasons
      FROM probed_media)
