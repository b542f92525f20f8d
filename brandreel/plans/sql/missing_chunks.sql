WITH arrived AS (
    SELECT chunk.folder || chunk.stem || '.mp4' AS source_path,
           list(chunk.number::BIGINT) AS numbers
    FROM (SELECT regexp_extract(file_path, '^(.*/|)chunks/([^/]+)_chunk_([0-9]{3,9})\.mp4$',
                                ['folder', 'stem', 'number']) AS chunk
          FROM media_catalog WHERE stage = 'video')
    WHERE chunk.stem != '' GROUP BY 1
)
SELECT source_path, i::INTEGER AS chunk_index, expected_chunks
FROM (SELECT *, (file_size_bytes + 99614719) // 99614720 AS expected_chunks
      FROM arrived JOIN probed_media ON file_path = source_path WHERE file_size_bytes > 104857600),
     unnest(range(expected_chunks)) AS indexes(i)
WHERE NOT list_contains(numbers, i)
