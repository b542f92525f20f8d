SELECT file_path, action AS moderation_action, recommendation AS approval_recommendation,
       CASE WHEN action = 'remove' OR recommendation = 'reject' THEN 'block'
            WHEN m.stamp IS NULL OR c.stamp IS NULL THEN 'waiting'
            WHEN action = 'approve' AND recommendation = 'approve' THEN 'release'
            ELSE 'review' END AS decision,
       greatest(m.stamp, c.stamp) AS decided_at
FROM latest_moderation AS m FULL JOIN latest_audits AS c USING (file_path)
