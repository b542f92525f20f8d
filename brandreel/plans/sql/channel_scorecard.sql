WITH videos AS (
    SELECT file_path, if(contains(file_path, '/'), split_part(file_path, '/', 1), '') AS channel,
           first(file_size_bytes ORDER BY ingested_at DESC, file_size_bytes DESC) AS size
    FROM media_catalog WHERE stage = 'video' GROUP BY file_path
), leaders AS (
    SELECT channel, brand AS top_brand FROM videos JOIN latest_seen USING (file_path)
    GROUP BY channel, brand
    QUALIFY row_number() OVER (
        PARTITION BY channel ORDER BY count(DISTINCT file_path) DESC, brand) = 1
)
SELECT channel, count(*) AS videos, sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (action IN ('flag_for_review', 'restrict', 'remove')) AS flagged_videos,
       count(*) FILTER (recommendation IN ('reject', 'escalate', 'approve_with_edits'))
           AS failing_videos,
       median(score) AS median_safety_score, any_value(top_brand) AS top_brand
FROM videos
LEFT JOIN latest_moderation USING (file_path)
LEFT JOIN latest_audits USING (file_path)
LEFT JOIN leaders USING (channel)
GROUP BY channel
