SELECT row_number() OVER (
           ORDER BY moderation_action != 'remove', moderation_action != 'restrict', file_path,
                    file_name, safety_rating, violence_level, hate_speech_level, age_rating
       ) AS queue_position, *
FROM (SELECT file_path, file_name,
             payload ->> 'overall_safety_rating' AS safety_rating,
             payload ->> 'moderation_action' AS moderation_action,
             payload ->> '$.moderation_categories.violence' AS violence_level,
             payload ->> '$.moderation_categories.hate_speech' AS hate_speech_level,
             payload ->> 'age_rating' AS age_rating
      FROM answers WHERE analysis = 'moderation')
WHERE moderation_action IN ('remove', 'restrict', 'flag_for_review')
