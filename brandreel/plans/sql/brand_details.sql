SELECT file_name,
       item ->> 'brand_name' AS detected_brand,
       item ->> 'sentiment' AS brand_specific_sentiment,
       item ->> 'role' AS brand_role,
       try_cast(payload ->> 'sentiment_confidence' AS DOUBLE) AS sentiment_confidence,
       try_cast(item ->> 'screen_time_pct' AS DOUBLE) AS screen_time_pct,
       payload ->> 'content_category' AS content_category
FROM appearances
