SELECT file_path, coalesce(products, 0)::BIGINT AS sponsored_products,
       coalesce(mentions, 0)::BIGINT AS paid_mentions,
       CASE WHEN NOT disclosed THEN 'undisclosed'
            WHEN disclosed AND NOT adequate THEN 'inadequate'
            WHEN disclosed IS NULL THEN 'unchecked' END AS finding
FROM (SELECT file_path,
             len([1 FOR flag IN (payload ->> '$.products_identified[*].is_sponsored')
                  IF try_cast(flag AS BOOLEAN)]) AS products
      FROM latest WHERE analysis = 'trend')
FULL JOIN (SELECT file_path,
                  len([1 FOR kind IN (payload ->> '$.brand_mentions[*].mention_type')
                       IF kind = 'paid']) AS mentions
           FROM latest WHERE analysis = 'mentions' AND stage = 'video') USING (file_path)
LEFT JOIN (SELECT file_path,
                  try_cast(payload ->> '$.disclosure_compliance.disclosure_present' AS BOOLEAN)
                      AS disclosed,
                  try_cast(payload ->> '$.disclosure_compliance.ftc_compliant' AS BOOLEAN)
                      AS adequate
           FROM latest WHERE analysis = 'compliance') USING (file_path)
WHERE sponsored_products + paid_mentions > 0 AND finding IS NOT NULL
