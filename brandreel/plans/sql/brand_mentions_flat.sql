SELECT stage, file_path, (place - 1)::INTEGER AS position,
       item ->> 'brand_name' AS brand_name,
       item ->> 'sentiment' AS sentiment,
       item ->> 'mention_type' AS mention_type,
       item ->> 'mention_context' AS mention_context,
       item ->> 'product_category' AS product_category,
       try_cast(item ->> 'mention_count' AS DOUBLE) AS mention_count,
       payload ->> '$.marketing_insights.content_category' AS content_category,
       stamp AS transcribed_at
FROM answers, unnest(json_extract(payload, '$.brand_mentions[*]')) WITH ORDINALITY AS e(item, place)
WHERE analysis = 'mentions'
