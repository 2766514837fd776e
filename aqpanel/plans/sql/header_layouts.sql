-- Listed entries grouped by the header they declare; a missing header is its own group.
WITH bodies AS (
    SELECT manifest_id, delivered_at,
           CAST(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS JSON) AS j
    FROM manifests
), keyed AS (
    SELECT manifest_id, delivered_at, j, unnest(json_keys(j)) AS entry_key
    FROM bodies
), listed AS (
    SELECT manifest_id, delivered_at, entry_key,
           json_extract(j, '$."' || entry_key || '"') ->> 'file_name' AS file_name,
           json_extract(j, '$."' || entry_key || '"') ->> 'region' AS region,
           CASE WHEN json_type(json_extract(j, '$."' || entry_key || '"') -> 'header') = 'ARRAY'
                THEN CAST(json_transform(json_extract(j, '$."' || entry_key || '"') -> 'header', '["VARCHAR"]') AS VARCHAR[])
           END AS header
    FROM keyed
    WHERE (json_extract(j, '$."' || entry_key || '"') ->> 'file_name') <> ''
)
SELECT header, count(*) AS n_entries, count(DISTINCT file_name) AS n_files
FROM listed
GROUP BY header
