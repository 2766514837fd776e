-- Each distinct date text with its day-first date and whether it is ok, blank or invalid.
WITH texts AS (
    SELECT DISTINCT obs_date AS date_text FROM readings_raw WHERE obs_date IS NOT NULL
), parsed AS (
    SELECT date_text, trim(date_text) AS t,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(trim(date_text), '%d/%m/%Y')::DATE END AS d
    FROM texts
)
SELECT date_text, d AS obs_date,
       CASE WHEN t = '' THEN 'blank' WHEN d IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM parsed
