SELECT file_path, file_name,
       payload ->> 'brand_placement_quality' AS placement_quality,
       payload ->> 'messaging_alignment' AS messaging_alignment,
       payload ->> '$.tone_assessment.tone_brand_fit' AS tone_fit,
       try_cast(payload ->> '$.disclosure_compliance.disclosure_present' AS BOOLEAN)
           AS disclosure_present,
       try_cast(payload ->> '$.disclosure_compliance.ftc_compliant' AS BOOLEAN) AS ftc_compliant,
       try_cast(payload ->> 'brand_safety_score' AS DOUBLE) AS brand_safety_score,
       payload ->> 'approval_recommendation' AS approval_recommendation,
       stamp AS analyzed_at
FROM answers WHERE analysis = 'compliance'
