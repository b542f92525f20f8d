SELECT analysis, stage, file_path, stamp AS stamped_at, layout, error,
       len(json_keys(payload))::INTEGER AS field_count
FROM answers
