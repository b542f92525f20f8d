SELECT item ->> 'sentiment' AS sentiment, count(*) AS count,
       (row_number() OVER (ORDER BY count(*) DESC, sentiment))::INTEGER AS position
FROM appearances WHERE sentiment IS NOT NULL GROUP BY sentiment
