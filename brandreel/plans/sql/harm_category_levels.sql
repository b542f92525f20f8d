SELECT category, payload ->> ('$.moderation_categories.' || category) AS level, count(*) AS files,
       count(*) FILTER ((payload ->> 'moderation_action') = 'approve') AS approved_files,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM latest,
     unnest(['violence', 'sexual_content', 'hate_speech', 'self_harm', 'dangerous_activities',
             'substance_use', 'profanity', 'misinformation_risk', 'child_safety']) AS c(category)
WHERE analysis = 'moderation' AND payload IS NOT NULL
GROUP BY 1, 2
