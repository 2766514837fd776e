-- Each distinct measure text with its numeric value; texts that are not decimal numbers give NULL.
WITH texts AS (
    SELECT DISTINCT v AS value_text
    FROM (SELECT unnest([vn_aqi, co, no2, pm_10, pm_2_5, so2]) AS v FROM readings_raw)
    WHERE v IS NOT NULL
)
SELECT value_text,
       CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(value_text) AS DOUBLE) END AS value
FROM texts
