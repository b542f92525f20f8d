SELECT file_path, file_name,
       payload ->> 'overall_safety_rating' AS safety_rating,
       try_cast(payload ->> 'harmful_content_detected' AS BOOLEAN) AS harmful_detected,
       payload ->> 'age_rating' AS age_rating,
       payload ->> 'moderation_action' AS moderation_action,
       payload ->> '$.moderation_categories.violence' AS violence_level,
       payload ->> '$.moderation_categories.sexual_content' AS sexual_content_level,
       payload ->> '$.moderation_categories.hate_speech' AS hate_speech_level,
       payload ->> '$.moderation_categories.profanity' AS profanity_level,
       try_cast(payload ->> '$.platform_suitability.youtube' AS BOOLEAN) AS youtube_safe,
       try_cast(payload ->> '$.platform_suitability.tiktok' AS BOOLEAN) AS tiktok_safe,
       try_cast(payload ->> '$.platform_suitability.instagram' AS BOOLEAN) AS instagram_safe,
       stamp AS analyzed_at
FROM answers WHERE analysis = 'moderation'
