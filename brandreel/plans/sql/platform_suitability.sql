SELECT platform, status,
       count(*) FILTER (
           coalesce(try_cast(payload ->> ('$.platform_suitability.' || lower(platform)) AS BOOLEAN),
                    false) = (status = 'safe')) AS count
FROM answers,
     (VALUES ('YouTube'), ('TikTok'), ('Instagram')) AS platforms(platform),
     (VALUES ('safe'), ('unsafe')) AS statuses(status)
WHERE analysis = 'moderation' GROUP BY platform, status
