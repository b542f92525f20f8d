SELECT payload ->> 'moderation_action' AS action, count(*) AS count,
       (row_number() OVER (ORDER BY count(*) DESC, action))::INTEGER AS position
FROM answers WHERE analysis = 'moderation' AND action IS NOT NULL GROUP BY action
