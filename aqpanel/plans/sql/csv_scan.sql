-- Plain CSV rows with the column names their files use, once per (file_name, line_no).
SELECT DISTINCT ON (file_name, line_no)
       file_name, line_no, obs_date AS "Date", vn_aqi AS "VN_AQI", co AS "CO", no2 AS "NO2",
       pm_10 AS "PM-10", pm_2_5 AS "PM-2-5", so2 AS "SO2"
FROM readings_raw
