-- Splitting a sentence at a term gives the text around each of its non-overlapping occurrences.
WITH sentences AS (
    SELECT stage, file_path, place,
           regexp_replace(part, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS sentence
    FROM latest,
         unnest(string_split(
             regexp_replace(payload ->> 'text', '([.!?])[[:space:]]+', '\1' || chr(1), 'g'), chr(1)
         )) WITH ORDINALITY AS s(part, place)
    WHERE analysis = 'transcription' AND error IS NULL
), terms AS (
    SELECT DISTINCT lower(trim(term, ' ')) AS term, kind FROM lexicon_terms
), hits AS (
    SELECT *, len([i FOR i IN range(1, len(around))
                   IF NOT regexp_matches(around[i], '[\pL\pN]$')
                      AND NOT regexp_matches(around[i + 1], '^[\pL\pN]')]) AS matches
    FROM (SELECT *, string_split(lower(sentence), term) AS around
          FROM sentences JOIN terms ON term != '' AND contains(lower(sentence), term))
), cued AS (
    SELECT *, list(kind) OVER (PARTITION BY stage, file_path, place) AS cues
    FROM hits WHERE matches > 0
)
SELECT stage, file_path, term AS brand, sum(matches)::BIGINT AS mention_count,
       arg_min(sentence, place) AS mention_context,
       CASE WHEN list_has_all(flatten(list(cues)), ['positive', 'negative']) THEN 'mixed'
            WHEN bool_or(list_contains(cues, 'positive')) THEN 'positive'
            WHEN bool_or(list_contains(cues, 'negative')) THEN 'negative'
            ELSE 'neutral' END AS sentiment,
       if(bool_or(list_contains(cues, 'sponsor')), 'paid', 'organic') AS mention_type
FROM cued WHERE kind = 'brand' GROUP BY stage, file_path, term
