-- Catalog files that are not JSON arrays, and array elements that are not
-- objects or have no string product_id, by 0-based position.
WITH f AS (
    SELECT file_name, body,
           NOT starts_with(body, chr(65279)) AND json_valid(body) AS valid
    FROM catalog_files
), files AS (
    SELECT file_name, NULL::INTEGER AS position,
           CASE WHEN valid THEN 'not_array' ELSE 'invalid_json' END AS reason
    FROM f WHERE NOT valid OR json_type(body) <> 'ARRAY'
), el AS (
    SELECT file_name, i::INTEGER AS position, json_extract(body, '$[' || i || ']') AS e
    FROM (SELECT file_name, body, unnest(range(json_array_length(body)::BIGINT)) AS i
          FROM f WHERE valid AND json_type(body) = 'ARRAY')
)
SELECT * FROM files
UNION ALL
SELECT file_name, position,
       CASE WHEN json_type(e) <> 'OBJECT' THEN 'not_object' ELSE 'no_product_id' END AS reason
FROM el
WHERE json_type(e) <> 'OBJECT' OR json_type(e, '$.product_id') IS DISTINCT FROM 'VARCHAR'
