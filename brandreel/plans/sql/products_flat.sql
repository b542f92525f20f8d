SELECT file_path, (place - 1)::INTEGER AS position,
       item ->> 'product_name' AS product_name,
       item ->> 'category' AS category,
       item ->> 'brand' AS brand,
       item ->> 'usage_context' AS usage_context,
       try_cast(item ->> 'is_sponsored' AS BOOLEAN) AS is_sponsored,
       try_cast(item ->> 'novel_use_case' AS BOOLEAN) AS novel_use_case,
       item ->> 'novel_use_description' AS novel_use_description,
       payload ->> '$.creator_demographics.estimated_age_range' AS creator_age_range,
       try_cast(payload ->> 'campaign_opportunity_score' AS DOUBLE) AS campaign_opportunity_score,
       stamp AS analyzed_at
FROM answers,
     unnest(json_extract(payload, '$.products_identified[*]')) WITH ORDINALITY AS e(item, place)
WHERE analysis = 'trend'
