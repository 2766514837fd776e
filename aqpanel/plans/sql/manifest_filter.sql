-- Manifest entries whose file_name is present and not empty.
WITH bodies AS (
    SELECT manifest_id, delivered_at,
           CAST(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS JSON) AS j
    FROM manifests
), entries AS (
    SELECT manifest_id, delivered_at, j, unnest(json_keys(j)) AS entry_key
    FROM bodies
), fields AS (
    SELECT manifest_id, delivered_at, entry_key,
           json_extract(j, '$."' || entry_key || '"') AS e
    FROM entries
)
SELECT manifest_id, delivered_at, entry_key,
       e ->> 'file_name' AS file_name,
       e ->> 'region' AS region,
       CAST(e ->> 'n_records' AS BIGINT) AS n_records,
       CASE WHEN json_type(e -> 'header') = 'ARRAY'
            THEN CAST(json_transform(e -> 'header', '["VARCHAR"]') AS VARCHAR[]) END AS header
FROM fields
WHERE (e ->> 'file_name') <> ''
