SELECT row_number() OVER (
           ORDER BY brand_safety_score, file_path, file_name, placement_quality, ftc_compliant,
                    approval_recommendation
       ) AS queue_position, *
FROM (SELECT file_path, file_name,
             payload ->> 'brand_placement_quality' AS placement_quality,
             try_cast(payload ->> '$.disclosure_compliance.ftc_compliant' AS BOOLEAN)
                 AS ftc_compliant,
             try_cast(payload ->> 'brand_safety_score' AS DOUBLE) AS brand_safety_score,
             payload ->> 'approval_recommendation' AS approval_recommendation
      FROM answers WHERE analysis = 'compliance')
WHERE approval_recommendation IN ('reject', 'escalate', 'approve_with_edits')
