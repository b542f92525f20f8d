-- Shared by all statements. `answers` is every stored result row with its payload and error,
-- `latest` each file's latest such row, and the others are the brands that these rows list.
WITH stored AS NOT MATERIALIZED (
    SELECT 'sentiment' AS analysis, 'video' AS stage, file_path, file_name, ingested_at,
           brand_sentiment_json AS document, analyzed_at AS stamp
    FROM brand_sentiment_results
    UNION ALL
    SELECT 'trend', 'video', file_path, file_name, NULL, trend_json, analyzed_at
    FROM product_trend_results
    UNION ALL
    SELECT 'compliance', 'video', file_path, file_name, NULL, compliance_json, analyzed_at
    FROM compliance_results
    UNION ALL
    SELECT 'moderation', 'video', file_path, file_name, NULL, moderation_json, analyzed_at
    FROM content_moderation_results
    UNION ALL
    SELECT 'transcription', stage, file_path, file_name, NULL, transcription_result, transcribed_at
    FROM transcriptions
    UNION ALL
    SELECT 'mentions', stage, file_path, file_name, NULL, brand_analysis, transcribed_at
    FROM brand_mention_results
), objects AS NOT MATERIALIZED (
    SELECT *, try_cast(document AS JSON) AS parsed,
           if(json_type(parsed) = 'OBJECT', parsed, NULL) AS top
    FROM stored
), bodies AS NOT MATERIALIZED (
    SELECT *, list_has_any(json_keys(top), ['value', 'error']) AS wrapped,
           coalesce(json_type(top, '$.value') = 'VARCHAR', false) AS as_text,
           CASE WHEN as_text THEN try_cast(top ->> '$.value' AS JSON)
                WHEN wrapped THEN json_extract(top, '$.value')
                ELSE top END AS body
    FROM objects
), outcomes AS NOT MATERIALIZED (
    SELECT *, list_contains(json_keys(body), 'structured_output') AS detailed,
           if(detailed, json_extract(body, '$.structured_output[0].raw_message'), body) AS outcome
    FROM bodies
), answers AS NOT MATERIALIZED (
    SELECT analysis, stage, file_path, file_name, ingested_at, document, stamp,
           if(json_type(outcome) = 'OBJECT', outcome, NULL) AS payload,
           CASE WHEN document IS NULL THEN NULL
                WHEN top IS NULL THEN 'unreadable'
                ELSE coalesce(top ->> '$.error', if(as_text AND body IS NULL, 'unreadable', NULL))
           END AS error,
           CASE WHEN payload IS NULL THEN 'none'
                WHEN detailed THEN if(wrapped, 'nested', 'details')
                WHEN as_text THEN 'value_text'
                ELSE if(wrapped, 'value', 'bare') END AS layout
    FROM outcomes
), latest AS NOT MATERIALIZED (
    SELECT * FROM answers
    QUALIFY row_number() OVER (
        PARTITION BY analysis, stage, file_path
        ORDER BY stamp DESC, document DESC NULLS LAST, file_name DESC, ingested_at DESC) = 1
), appearances AS NOT MATERIALIZED (
    SELECT *, unnest(json_extract(payload, '$.brands_detected[*]')) AS item
    FROM answers WHERE analysis = 'sentiment'
), spoken_mentions AS NOT MATERIALIZED (
    SELECT *, unnest(json_extract(payload, '$.brand_mentions[*]')) AS item
    FROM answers WHERE analysis = 'mentions'
), latest_seen AS NOT MATERIALIZED (
    SELECT *, lower(trim(item ->> 'brand_name', ' ')) AS brand
    FROM (SELECT *, unnest(json_extract(payload, '$.brands_detected[*]')) AS item
          FROM latest WHERE analysis = 'sentiment')
    WHERE brand != ''
), latest_spoken AS NOT MATERIALIZED (
    SELECT *, lower(trim(item ->> 'brand_name', ' ')) AS brand
    FROM (SELECT *, unnest(json_extract(payload, '$.brand_mentions[*]')) AS item
          FROM latest WHERE analysis = 'mentions')
    WHERE brand != ''
), latest_moderation AS NOT MATERIALIZED (
    SELECT file_path, stamp, payload ->> 'moderation_action' AS action
    FROM latest WHERE analysis = 'moderation'
), latest_audits AS NOT MATERIALIZED (
    SELECT file_path, stamp, payload ->> 'approval_recommendation' AS recommendation,
           try_cast(payload ->> 'brand_safety_score' AS DOUBLE) AS score
    FROM latest WHERE analysis = 'compliance'
)
