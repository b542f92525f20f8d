SELECT regexp_replace(file_path, '^(.*/)?chunks/([^/]+)_chunk_[0-9]{3,9}\.mp4$', '\1\2.mp4')
           AS source_path,
       count(DISTINCT file_path) AS files,
       CASE WHEN bool_or(action = 'remove') THEN 'remove'
            WHEN bool_or(action = 'restrict') THEN 'restrict'
            WHEN bool_or(action = 'flag_for_review') THEN 'flag_for_review'
            WHEN bool_or(action = 'approve') THEN 'approve' END AS strictest_action,
       min(score) AS min_safety_score,
       list_sort(list_distinct(list(brand))) AS brands
FROM (SELECT DISTINCT file_path FROM stored
      WHERE analysis IN ('sentiment', 'compliance', 'moderation'))
LEFT JOIN latest_seen USING (file_path)
LEFT JOIN latest_moderation USING (file_path)
LEFT JOIN latest_audits USING (file_path)
GROUP BY 1
