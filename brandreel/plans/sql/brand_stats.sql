SELECT item ->> 'brand_name' AS detected_brand,
       count(*) AS total_appearances,
       count(*) FILTER ((item ->> 'sentiment') = 'positive') AS positive_count,
       floor(1000 * positive_count / total_appearances + 0.5) / 10 AS positive_pct
FROM appearances GROUP BY 1
