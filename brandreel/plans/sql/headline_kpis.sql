SELECT count(DISTINCT item ->> 'brand_name') AS total_brands,
       floor(1000 * count(*) FILTER ((item ->> 'sentiment') = 'positive') / greatest(count(*), 1)
             + 0.5) / 10 AS positive_pct,
       (SELECT count(*) FROM answers
        WHERE analysis = 'moderation'
          AND (payload ->> 'moderation_action') IN ('flag_for_review', 'restrict', 'remove')
       ) AS flagged_count,
       (SELECT count(*) FROM answers
        WHERE analysis = 'compliance'
          AND (payload ->> 'approval_recommendation')
              IN ('reject', 'escalate', 'approve_with_edits')
       ) AS compliance_fail_count
FROM appearances
