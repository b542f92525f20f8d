-- DuckDB's levenshtein counts bytes, so one edit is spelled out here over code points.
WITH RECURSIVE brands AS MATERIALIZED (
    SELECT lower(trim(item ->> 'brand_name', ' ')) AS brand, count(*) AS occurrences
    FROM (SELECT item FROM appearances UNION ALL SELECT item FROM spoken_mentions)
    WHERE brand != '' GROUP BY 1
), links AS MATERIALIZED (
    SELECT a, b FROM (SELECT brand AS a FROM brands), (SELECT brand AS b FROM brands)
    WHERE least(length(a), length(b)) >= 5 AND levenshtein(a, b) BETWEEN 1 AND 4
      AND list_bool_or([
              left(a, i - 1) = left(b, i - 1)
              AND (a[i + 1:] = b[i + 1:] OR a[i:] = b[i + 1:] OR a[i + 1:] = b[i:])
              FOR i IN range(1, length(a) + 2)])
), reached(brand, member) AS (
    SELECT brand, brand FROM brands
    UNION
    SELECT brand, b FROM reached JOIN links ON a = member
)
SELECT own.brand, own.occurrences,
       first(member ORDER BY other.occurrences DESC, member) AS group_name, count(*) AS group_size
FROM reached
JOIN brands AS own ON own.brand = reached.brand
JOIN brands AS other ON other.brand = member
GROUP BY own.brand, own.occurrences
