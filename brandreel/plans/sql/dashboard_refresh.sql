WITH labels AS (
    SELECT 'sentiment' AS panel, item ->> 'sentiment' AS label FROM appearances
    UNION ALL
    SELECT 'moderation', payload ->> 'moderation_action' FROM answers WHERE analysis = 'moderation'
    UNION ALL
    SELECT 'approval', payload ->> 'approval_recommendation'
    FROM answers WHERE analysis = 'compliance'
), brands AS (
    SELECT item ->> 'brand_name' AS brand, count(*) AS total FROM appearances GROUP BY 1
)
SELECT panel, label, count(*)::DOUBLE AS value FROM labels WHERE label IS NOT NULL GROUP BY 1, 2
UNION ALL
(SELECT 'top_brands', brand, total FROM brands ORDER BY total DESC, brand NULLS LAST LIMIT 20)
UNION ALL
SELECT 'platform_' || status, platform,
       count(*) FILTER (
           coalesce(try_cast(payload ->> ('$.platform_suitability.' || lower(platform)) AS BOOLEAN),
                    false) = (status = 'safe'))
FROM answers,
     (VALUES ('YouTube'), ('TikTok'), ('Instagram')) AS platforms(platform),
     (VALUES ('safe'), ('unsafe')) AS statuses(status)
WHERE analysis = 'moderation' GROUP BY platform, status
UNION ALL
SELECT 'kpi', 'total_brands', count(brand) FROM brands
UNION ALL
SELECT 'kpi', 'positive_pct',
       floor(1000 * count(*) FILTER (label = 'positive') / greatest(count(*), 1) + 0.5) / 10
FROM labels WHERE panel = 'sentiment'
UNION ALL
SELECT 'kpi', 'flagged_count', count(*)
FROM labels WHERE panel = 'moderation' AND label IN ('flag_for_review', 'restrict', 'remove')
UNION ALL
SELECT 'kpi', 'compliance_fail_count', count(*)
FROM labels WHERE panel = 'approval' AND label IN ('reject', 'escalate', 'approve_with_edits')
