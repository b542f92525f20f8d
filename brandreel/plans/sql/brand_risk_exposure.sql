SELECT brand, count(*) AS files,
       count(*) FILTER (action IN ('flag_for_review', 'restrict', 'remove')) AS flagged_files,
       count(*) FILTER (recommendation IN ('reject', 'escalate', 'approve_with_edits'))
           AS failing_files,
       avg(score) AS mean_safety_score
FROM (SELECT DISTINCT file_path, brand FROM latest_seen)
LEFT JOIN latest_moderation USING (file_path)
LEFT JOIN latest_audits USING (file_path)
GROUP BY brand
