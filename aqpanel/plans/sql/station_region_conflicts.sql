-- Stations whose listed entries carry two or more distinct region texts.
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
), station_regions AS (
    SELECT DISTINCT regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS station_id, region
    FROM listed
    WHERE region IS NOT NULL
)
SELECT station_id, list_sort(list(region)) AS regions,
       count(DISTINCT lower(trim(region))) AS n_normalized
FROM station_regions
GROUP BY station_id
HAVING count(*) >= 2
