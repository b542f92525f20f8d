SELECT payload ->> 'approval_recommendation' AS recommendation, count(*) AS count,
       (row_number() OVER (ORDER BY count(*) DESC, recommendation))::INTEGER AS position
FROM answers WHERE analysis = 'compliance' AND recommendation IS NOT NULL GROUP BY recommendation
