SELECT sentiment, lower(trim(cue, ' ')) AS driver, count(*) AS approx_count,
       (sum(count(*)) OVER (PARTITION BY sentiment))::BIGINT AS total
FROM (SELECT item ->> 'sentiment' AS sentiment, unnest(item ->> '$.sentiment_drivers[*]') AS cue
      FROM appearances)
WHERE sentiment IN ('positive', 'neutral', 'negative') AND driver != ''
GROUP BY 1, 2
QUALIFY 100 * approx_count >= total
