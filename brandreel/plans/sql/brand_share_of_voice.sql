SELECT *, videos / sum(videos) OVER (PARTITION BY week, category) AS share
FROM (SELECT date_trunc('week', make_timestamp(epoch_us(ingested_at)))::DATE AS week,
             coalesce(nullif(lower(trim(payload ->> 'content_category', ' ')), ''), 'unknown')
                 AS category,
             brand,
             count(DISTINCT regexp_replace(
                 file_path, '^(.*/)?chunks/([^/]+)_chunk_[0-9]{3,9}\.mp4$', '\1\2.mp4')) AS videos
      FROM latest_seen GROUP BY 1, 2, 3)
