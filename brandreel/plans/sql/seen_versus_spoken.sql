WITH answered AS (
    SELECT file_path FROM latest
    WHERE analysis IN ('sentiment', 'mentions') AND stage = 'video' AND payload IS NOT NULL
    GROUP BY file_path HAVING count(*) = 2
), seen AS (
    SELECT file_path, brand, list(item ->> 'sentiment') AS seen_as FROM latest_seen GROUP BY 1, 2
), spoken AS (
    SELECT file_path, brand, list(item ->> 'sentiment') AS spoken_as
    FROM latest_spoken WHERE stage = 'video' GROUP BY 1, 2
)
SELECT brand,
       count(*) FILTER (spoken_as IS NULL) AS seen_only,
       count(*) FILTER (seen_as IS NULL) AS spoken_only,
       count(*) FILTER (seen_as IS NOT NULL AND spoken_as IS NOT NULL) AS seen_and_spoken,
       count(*) FILTER (
           list_contains(seen_as, 'positive') AND list_contains(spoken_as, 'negative')
           OR list_contains(seen_as, 'negative') AND list_contains(spoken_as, 'positive')
       ) AS conflicts
FROM seen FULL JOIN spoken USING (file_path, brand)
WHERE file_path IN (SELECT file_path FROM answered)
GROUP BY brand
