-- DuckDB's levenshtein counts bytes, so one edit is spelled out here over code points.
WITH spellings AS (
    SELECT item ->> 'brand_name' AS spelling, lower(trim(item ->> 'brand_name', ' ')) AS name,
           count(*) AS occurrences
    FROM (SELECT item FROM appearances UNION ALL SELECT item FROM spoken_mentions)
    WHERE spelling IS NOT NULL GROUP BY 1, 2
), terms AS (
    SELECT DISTINCT lower(trim(term, ' ')) AS term FROM lexicon_terms WHERE kind = 'brand'
), close AS (
    SELECT spelling, term AS brand, (name != term)::INTEGER AS distance
    FROM spellings, terms
    WHERE name = term AND name != ''
       OR least(length(name), length(term)) >= 5 AND levenshtein(name, term) <= 4
          AND list_bool_or([
                  left(name, i - 1) = left(term, i - 1)
                  AND (name[i + 1:] = term[i + 1:] OR name[i:] = term[i + 1:]
                       OR name[i + 1:] = term[i:])
                  FOR i IN range(1, length(name) + 2)])
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, term) = 1
)
SELECT spelling, occurrences, brand, distance FROM spellings LEFT JOIN close USING (spelling)
