SELECT platform,
       count(*) FILTER (
           try_cast(payload ->> ('$.platform_suitability.' || lower(platform)) AS BOOLEAN)) AS safe,
       count(*) - safe AS unsafe
FROM answers, (VALUES ('YouTube'), ('TikTok'), ('Instagram')) AS platforms(platform)
WHERE analysis = 'moderation' GROUP BY platform
