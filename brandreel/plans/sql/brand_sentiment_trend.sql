WITH daily AS (
    SELECT brand, make_timestamp(epoch_us(ingested_at))::DATE AS day, count(*) AS total,
           sum(CASE item ->> 'sentiment' WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END)
               AS score
    FROM latest_seen GROUP BY 1, 2
)
SELECT d.brand, d.day, d.total AS appearances, d.score / d.total AS net_sentiment,
       sum(w.total)::BIGINT AS appearances_7d, sum(w.score) / sum(w.total) AS net_sentiment_7d
FROM daily AS d JOIN daily AS w ON w.brand = d.brand AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY d.brand, d.day, d.total, d.score
