SELECT brand, mention_type, coalesce(stage, 'all') AS stage,
       count(DISTINCT file) AS files, sum(weight) AS mentions,
       sum(if(sentiment = 'positive', weight, 0)) / sum(weight) AS positive_share
FROM (SELECT brand, stage, [stage, file_path] AS file, item ->> 'sentiment' AS sentiment,
             item ->> 'mention_type' AS written_type,
             if(written_type IN ('paid', 'organic'), written_type, 'unknown') AS mention_type,
             try_cast(item ->> 'mention_count' AS DOUBLE) AS written_count,
             if(written_count > 0, written_count, 1) AS weight
      FROM latest_spoken)
GROUP BY brand, mention_type, ROLLUP (stage)
