SELECT *,
       (row_number() OVER (PARTITION BY category ORDER BY files DESC, product))::INTEGER AS position
FROM (SELECT lower(trim(item ->> 'category', ' ')) AS category,
             lower(trim(item ->> 'product_name', ' ')) AS product,
             count(DISTINCT file_path) AS files,
             count(DISTINCT file_path) FILTER (try_cast(item ->> 'is_sponsored' AS BOOLEAN))
                 AS sponsored_files,
             count(DISTINCT file_path) FILTER (try_cast(item ->> 'novel_use_case' AS BOOLEAN))
                 AS novel_files
      FROM (SELECT *, unnest(json_extract(payload, '$.products_identified[*]')) AS item
            FROM latest WHERE analysis = 'trend')
      WHERE category != '' AND product != '' GROUP BY 1, 2)
QUALIFY position <= 5
