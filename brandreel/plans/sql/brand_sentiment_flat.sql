SELECT file_path, file_name,
       payload ->> 'primary_brand' AS primary_brand,
       payload ->> 'overall_sentiment' AS overall_sentiment,
       try_cast(payload ->> 'sentiment_confidence' AS DOUBLE) AS sentiment_confidence,
       payload ->> 'competitive_positioning' AS competitive_positioning,
       payload ->> 'target_audience_inferred' AS target_audience,
       payload ->> 'content_category' AS content_category,
       item ->> 'brand_name' AS detected_brand,
       item ->> 'sentiment' AS brand_specific_sentiment,
       item ->> 'role' AS brand_role,
       try_cast(item ->> 'screen_time_pct' AS DOUBLE) AS screen_time_pct,
       stamp AS analyzed_at
FROM appearances
