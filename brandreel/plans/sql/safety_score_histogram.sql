-- Scores and steps are counted in billionths, so that edges compare exactly.
WITH scores AS (
    SELECT round(score * 1e9)::HUGEINT AS units
    FROM (SELECT try_cast(payload ->> 'brand_safety_score' AS DOUBLE) AS score
          FROM answers WHERE analysis = 'compliance')
    WHERE isfinite(score)
), extent AS (
    SELECT min(units) AS low, max(units) AS high FROM scores
), chosen AS (
    SELECT low, high, if(low = high, 1e9, min(factor * 10 ** power)) AS step
    FROM extent, (VALUES (1), (2), (5)) AS factors(factor), range(20) AS powers(power)
    WHERE ceil(high / (factor * 10 ** power)) - floor(low / (factor * 10 ** power)) <= 20
    GROUP BY low, high
)
SELECT bin * step / 1e9 AS bin_start, (bin + 1) * step / 1e9 AS bin_end, count(*) AS count
FROM (SELECT step,
             if(units = high AND low < high, ceil(units / step) - 1, floor(units / step)) AS bin
      FROM scores, chosen)
GROUP BY bin, step
