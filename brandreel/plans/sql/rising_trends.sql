WITH weekly AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(stamp)))::DATE AS week,
           lower(trim(item ->> 'trend_name', ' ')) AS trend,
           count(DISTINCT file_path) AS files,
           count(DISTINCT file_path) FILTER ((item ->> 'confidence') = 'high') AS confident_files
    FROM (SELECT *, unnest(json_extract(payload, '$.emerging_trends[*]')) AS item
          FROM latest WHERE analysis = 'trend')
    WHERE trend != '' GROUP BY 1, 2
)
SELECT *,
       (row_number() OVER (PARTITION BY week ORDER BY files - previous_files DESC, trend))::INTEGER
           AS position
FROM (SELECT weekly.*, coalesce(earlier.files, 0) AS previous_files
      FROM weekly
      LEFT JOIN weekly AS earlier
             ON earlier.trend = weekly.trend AND earlier.week = weekly.week - 7)
WHERE files > previous_files
QUALIFY position <= 10
