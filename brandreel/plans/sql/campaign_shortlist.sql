SELECT brand,
       (row_number() OVER (PARTITION BY brand ORDER BY opportunity DESC, file_path))::INTEGER
           AS position,
       file_path, opportunity AS campaign_opportunity_score, campaign_angle
FROM (SELECT file_path, lower(trim(payload ->> 'primary_brand', ' ')) AS brand,
             payload ->> 'overall_sentiment' AS overall
      FROM latest WHERE analysis = 'sentiment')
JOIN (SELECT file_path, try_cast(payload ->> 'campaign_opportunity_score' AS DOUBLE) AS opportunity,
             payload ->> 'campaign_angle_suggestion' AS campaign_angle
      FROM latest WHERE analysis = 'trend') USING (file_path)
JOIN latest_moderation USING (file_path)
JOIN latest_audits USING (file_path)
WHERE action = 'approve' AND recommendation = 'approve' AND opportunity IS NOT NULL
  AND overall IN ('positive', 'very_positive') AND brand NOT IN ('', 'none')
QUALIFY position <= 3
