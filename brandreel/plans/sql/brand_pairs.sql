WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS total
    FROM (SELECT DISTINCT file_path, brand FROM latest_seen)
)
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS files,
       a.total AS files_a, b.total AS files_b,
       count(*) * (SELECT count(DISTINCT file_path) FROM shown) / (a.total * b.total) AS lift
FROM shown AS a JOIN shown AS b ON a.file_path = b.file_path AND a.brand < b.brand
GROUP BY a.brand, b.brand, a.total, b.total
