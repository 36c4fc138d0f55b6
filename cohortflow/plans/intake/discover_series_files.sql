WITH located AS (
    SELECT size_bytes, segments,
           list_position(list_transform(segments[:-2], lambda segment: regexp_full_match(segment, 'id=[0-9a-f]{8}')), true) AS place
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM series_files)
), files AS (
    SELECT coalesce(array_to_string(segments[:place - 1], '/'), '') AS tree, segments[place][4:] AS id, size_bytes,
           len(segments) = place + 1 AND ends_with(segments[-1], '.parquet') AND segments[-1][1] NOT IN ('.', '_')
               AND coalesce(size_bytes, 1) > 0 AS is_data
    FROM located
    WHERE place > 0
)
SELECT tree, id, count(*) FILTER (is_data) AS data_files, count(*) FILTER (NOT is_data) AS stray_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes, bool_or(is_data) AS has_data
FROM files
GROUP BY ALL
